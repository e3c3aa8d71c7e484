-- Loss ratio by policy type: ratio of sums.
select policy_type as policy__policy_type,
       cast(sum(total_settlement_paid) as double) / nullif(cast(sum(annual_premium_amount) as double), 0)
           as loss_ratio
from fct_policy_summary group by 1
