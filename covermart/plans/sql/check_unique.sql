-- Policy numbers on more than one policy fact row.
select policy_number as value, count(*) as n from fct_policies
where policy_number is not null group by 1 having count(*) > 1
