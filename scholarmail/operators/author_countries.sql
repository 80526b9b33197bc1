-- uses: publication_selection
-- Distinct author countries from affiliation and reprint addresses of selected publications.
select distinct ut, author_seq, country_id
from (select aa.ut, aa.author_seq, pa.country_id
      from author_affiliation as aa
      join pub_affiliation as pa on aa.ut = pa.ut and aa.affiliation_seq = pa.affiliation_seq
      where pa.country_id is not null
      union all
      select ar.ut, ar.author_seq, pr.country_id
      from author_reprint as ar
      join pub_reprint as pr on ar.ut = pr.ut and ar.reprint_seq = pr.reprint_seq
      where pr.country_id is not null) as x
where ut in (select ut from publication_selection)
