-- Articles and reviews 2005-2024 with primary main field, gold open-access flag (type 6) and retraction flag.
select p.ut,
       lower(regexp_replace(p.doi, '^\s+|\s+$', '', 'g')) as doi,
       p.pub_year,
       f.main_field_id,
       p.source_id,
       p.publisher_unified_id,
       p.primary_language_id,
       case when exists (select 1 from pub_oa_type as o where o.ut = p.ut and o.open_access_type_id = 6)
            then 1 else 0 end as is_gold_oa,
       case when exists (select 1 from retraction_notice as r
                         where lower(regexp_replace(r.originalpaperdoi, '^\s+|\s+$', '', 'g'))
                             = lower(regexp_replace(p.doi, '^\s+|\s+$', '', 'g')))
            then 1 else 0 end as is_retracted
from publication as p
left join (select micro_cluster_id, min(main_field_id) as main_field_id
           from cluster_field where is_primary_main_field = 1 group by micro_cluster_id) as f
       on p.micro_cluster_id = f.micro_cluster_id
where p.pub_year between 2005 and 2024
  and p.doc_type_id in (1, 2)
