-- Policy count by status.
select policy_status as policy__policy_status, count(policy_id) as policy_count
from fct_policy_summary group by 1
