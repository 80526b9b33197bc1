-- Rows, distinct keys and repeated keys of the keys the joins rely on.
select check_name, cast(sum(n) as bigint) as n_rows, cast(count(*) as bigint) as n_keys,
       cast(sum(case when n > 1 then 1 else 0 end) as bigint) as n_repeated_keys,
       sum(case when n > 1 then 1 else 0 end) = 0 as passed
from (select 'publication.ut' as check_name, count(*) as n from publication group by ut
      union all select 'pub_author.ut_author_seq', count(*) from pub_author group by ut, author_seq
      union all select 'email_address.email_id', count(*) from email_address group by email_id
      union all select 'domain_validation.domain_name', count(*) from domain_validation
                group by lower(regexp_replace(domain_name, '^\s+|\s+$', '', 'g'))
      union all select 'pub_affiliation.ut_affiliation_seq', count(*) from pub_affiliation group by ut, affiliation_seq
      union all select 'pub_reprint.ut_reprint_seq', count(*) from pub_reprint group by ut, reprint_seq) as k
group by check_name
