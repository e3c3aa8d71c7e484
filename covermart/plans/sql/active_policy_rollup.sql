-- Active policies per type plus a grand total; NULL types share the ALL label.
select coalesce(policy_type, 'ALL') as policy_type, count(*) as active_policy_count
from fct_policies where is_active_policy
group by rollup (policy_type)
order by 1, 2
