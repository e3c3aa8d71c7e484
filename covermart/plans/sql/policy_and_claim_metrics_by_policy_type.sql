-- Policy metrics and claim metrics per policy type, each on its own grain, then put side by side.
with p as (
    select policy_type, count(policy_id) as policy_count,
           cast(sum(annual_premium_amount) as decimal(38,2)) as total_annual_premium,
           cast(sum(total_settlement_paid) as double) / nullif(cast(sum(annual_premium_amount) as double), 0)
               as loss_ratio
    from fct_policy_summary group by 1
), c as (
    select s.policy_type, count(c.claim_id) as claim_count,
           avg(c.days_to_settlement) filter (where c.is_settled_claim) as average_time_to_claim_settlement
    from fct_claims c left join fct_policy_summary s on c.policy_id = s.policy_id group by 1
)
select coalesce(p.policy_type, c.policy_type) as policy__policy_type,
       p.policy_count, p.total_annual_premium, p.loss_ratio, c.claim_count, c.average_time_to_claim_settlement
from p full outer join c on p.policy_type is not distinct from c.policy_type
