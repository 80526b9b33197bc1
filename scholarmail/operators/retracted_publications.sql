-- uses: publication_selection
-- Selected retracted publications with their number of notices after DOI normalisation.
select p.ut, p.doi, p.pub_year, cast(count(*) as bigint) as n_notices
from publication_selection as p
join retraction_notice as r on lower(regexp_replace(r.originalpaperdoi, '^\s+|\s+$', '', 'g')) = p.doi
where p.is_retracted = 1
group by p.ut, p.doi, p.pub_year
