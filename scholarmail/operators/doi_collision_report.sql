-- Normalised DOIs held by two or more publication records.
select lower(regexp_replace(doi, '^\s+|\s+$', '', 'g')) as doi, cast(count(*) as bigint) as n_publications,
       min(ut) as first_ut
from publication where doi is not null
group by 1 having count(*) >= 2
