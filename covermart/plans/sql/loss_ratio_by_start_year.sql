-- Cohort loss ratio by policy start year.
select cast(date_trunc('year', policy_start_date) as date) as metric_time__year,
       cast(sum(annual_premium_amount) as decimal(38,2)) as total_annual_premium,
       cast(sum(total_settlement_paid) as decimal(38,2)) as total_settlement_amount,
       cast(sum(total_settlement_paid) as double) / nullif(cast(sum(annual_premium_amount) as double), 0)
           as loss_ratio
from fct_policy_summary group by 1
