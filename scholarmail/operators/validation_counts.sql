-- Classified domains, and those classified by the education-suffix rule.
select cast(count(*) as bigint) as n_classified_domain_name,
       cast(count(edu_suffix) as bigint) as n_classified_domain_names_using_edu_suffix_rule
from domain_validation
