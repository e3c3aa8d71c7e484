-- The eight metrics, ungrouped, in one row.
with p as (
    select count(policy_id) as policy_count,
           case when count(*) filter (where is_active_policy) > 0
                then count(policy_id) filter (where is_active_policy) end as active_policies,
           cast(sum(annual_premium_amount) as decimal(38,2)) as total_annual_premium,
           cast(sum(total_settlement_paid) as decimal(38,2)) as total_settlement_amount,
           cast(sum(total_settlement_paid) as double) / nullif(cast(sum(annual_premium_amount) as double), 0)
               as loss_ratio
    from fct_policy_summary
), c as (
    select count(claim_id) as claim_count,
           count(*) filter (where is_settled_claim) as settled_claims,
           avg(days_to_settlement) filter (where is_settled_claim) as average_time_to_claim_settlement
    from fct_claims
)
select p.policy_count, p.active_policies, c.claim_count, c.settled_claims, p.total_annual_premium,
       p.total_settlement_amount, c.average_time_to_claim_settlement, p.loss_ratio
from p, c
