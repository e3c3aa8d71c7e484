-- Active policies by holder state; states without an active policy have no row.
select state_code as policy__state_code, count(policy_id) as active_policies
from fct_policy_summary where is_active_policy group by 1
