-- One row per stored address: normalised registered domain, its validated class and the student-like flag.
select e.email_id,
       e.email,
       e.domain_name,
       v.is_institutional_domain_name_after_validation as is_institutional_domain,
       case when v.is_institutional_domain_name_after_validation is null then null
            when v.is_institutional_domain_name_after_validation = 1 and regexp_matches(e.username, '[0-9]{5}') then 1
            else 0 end as is_student_email
from (select email_id, email, username, lower(regexp_replace(domain_name, '^\s+|\s+$', '', 'g')) as domain_name
      from email_address) as e
left join (select lower(regexp_replace(domain_name, '^\s+|\s+$', '', 'g')) as domain_name,
                  is_institutional_domain_name_after_validation
           from domain_validation) as v
       on e.domain_name = v.domain_name
