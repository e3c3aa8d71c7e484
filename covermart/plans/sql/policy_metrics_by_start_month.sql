-- Policy count, active policies and written premium per start month.
select cast(date_trunc('month', policy_start_date) as date) as metric_time__month,
       count(policy_id) as policy_count,
       case when count(*) filter (where is_active_policy) > 0
            then count(policy_id) filter (where is_active_policy) end as active_policies,
       cast(sum(annual_premium_amount) as decimal(38,2)) as total_annual_premium
from fct_policy_summary group by 1
