-- Written against collected premium per policy type.
select policy_type, count(*) as policy_count,
       cast(sum(annual_premium_amount) as decimal(38,2)) as total_annual_premium,
       cast(sum(total_premium_paid) as decimal(38,2)) as total_premium_paid,
       cast(sum(total_premium_adjustments) as decimal(38,2)) as total_premium_adjustments,
       cast(sum(total_net_premium_collected) as decimal(38,2)) as total_net_premium_collected,
       cast(sum(total_net_premium_collected) as double) / nullif(cast(sum(annual_premium_amount) as double), 0)
           as collection_ratio
from fct_policy_summary group by policy_type
