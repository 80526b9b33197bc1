-- Per reference: child rows with all reference columns set, and those finding no parent row.
select 'pub_author.email_id' as relation, cast(count(*) as bigint) as n_rows,
       cast(count(*) filter (where not exists (select 1 from email_address as p where p.email_id = c.email_id)) as bigint) as n_orphan_rows
from pub_author as c where c.email_id is not null
union all
select 'author_reprint.author', count(*),
       count(*) filter (where not exists (select 1 from pub_author as p where p.ut = c.ut and p.author_seq = c.author_seq))
from author_reprint as c where c.ut is not null and c.author_seq is not null
union all
select 'author_affiliation.author', count(*),
       count(*) filter (where not exists (select 1 from pub_author as p where p.ut = c.ut and p.author_seq = c.author_seq))
from author_affiliation as c where c.ut is not null and c.author_seq is not null
union all
select 'author_affiliation.address', count(*),
       count(*) filter (where not exists (select 1 from pub_affiliation as p where p.ut = c.ut and p.affiliation_seq = c.affiliation_seq))
from author_affiliation as c where c.ut is not null and c.affiliation_seq is not null
union all
select 'author_reprint.address', count(*),
       count(*) filter (where not exists (select 1 from pub_reprint as p where p.ut = c.ut and p.reprint_seq = c.reprint_seq))
from author_reprint as c where c.ut is not null and c.reprint_seq is not null
union all
select 'pub_affiliation.country_id', count(*),
       count(*) filter (where not exists (select 1 from code_label as p where p.kind = 'country' and p.code = c.country_id))
from pub_affiliation as c where c.country_id is not null
union all
select 'pub_reprint.country_id', count(*),
       count(*) filter (where not exists (select 1 from code_label as p where p.kind = 'country' and p.code = c.country_id))
from pub_reprint as c where c.country_id is not null
union all
select 'publication.primary_language_id', count(*),
       count(*) filter (where not exists (select 1 from code_label as p where p.kind = 'language' and p.code = c.primary_language_id))
from publication as c where c.primary_language_id is not null
union all
select 'publication.publisher_unified_id', count(*),
       count(*) filter (where not exists (select 1 from code_label as p where p.kind = 'publisher' and p.code = c.publisher_unified_id))
from publication as c where c.publisher_unified_id is not null
union all
select 'publication.micro_cluster_id', count(*),
       count(*) filter (where not exists (select 1 from cluster_field as p where p.micro_cluster_id = c.micro_cluster_id))
from publication as c where c.micro_cluster_id is not null
union all
select 'email_address.domain_name', count(*),
       count(*) filter (where not exists (select 1 from domain_validation as p
                                          where lower(regexp_replace(p.domain_name, '^\s+|\s+$', '', 'g'))
                                              = lower(regexp_replace(c.domain_name, '^\s+|\s+$', '', 'g'))))
from email_address as c where c.domain_name is not null
