-- uses: publication_selection
-- Each author row of a selected publication, with 0/1 flags for its position and for having a reprint address.
select ut, author_seq, email_id,
       cast(author_seq = 1 as integer) as is_first_author,
       cast(row_number() over (partition by ut order by author_seq desc) = 1 as integer) as is_last_author,
       cast((ut, author_seq) in (select (ut, author_seq) from author_reprint) as integer) as is_reprint_author
from pub_author
where ut in (select ut from publication_selection)
