-- The 100 e-mail ids on most author rows, with the stored address.
select a.email_id, e.email, a.n_author_rows, a.n_publications
from (select email_id, cast(count(*) as bigint) as n_author_rows, cast(count(distinct ut) as bigint) as n_publications
      from pub_author where email_id is not null group by email_id
      order by count(*) desc, email_id limit 100) as a
left join email_address as e on a.email_id = e.email_id
