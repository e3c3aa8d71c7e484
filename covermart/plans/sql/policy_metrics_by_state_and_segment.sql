-- Five policy metrics per holder state and segment; active policies NULL where none.
select state_code as policy__state_code, customer_segment as policy__customer_segment,
       count(policy_id) as policy_count,
       case when count(*) filter (where is_active_policy) > 0
            then count(policy_id) filter (where is_active_policy) end as active_policies,
       cast(sum(annual_premium_amount) as decimal(38,2)) as total_annual_premium,
       cast(sum(total_settlement_paid) as decimal(38,2)) as total_settlement_amount,
       cast(sum(total_settlement_paid) as double) / nullif(cast(sum(annual_premium_amount) as double), 0)
           as loss_ratio
from fct_policy_summary group by 1, 2
