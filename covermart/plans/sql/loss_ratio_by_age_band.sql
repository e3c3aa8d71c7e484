-- Premium, payouts and loss ratio per holder age band; missing holders form a NULL band.
select age_band as policy__age_band, count(policy_id) as policy_count,
       cast(sum(annual_premium_amount) as decimal(38,2)) as total_annual_premium,
       cast(sum(total_settlement_paid) as decimal(38,2)) as total_settlement_amount,
       cast(sum(total_settlement_paid) as double) / nullif(cast(sum(annual_premium_amount) as double), 0)
           as loss_ratio
from fct_policy_summary group by 1
