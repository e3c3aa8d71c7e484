-- Loss ratio per policy type from the summary metric and from the report, and whether they agree.
with m as (
    select policy_type,
           cast(sum(total_settlement_paid) as double) / nullif(cast(sum(annual_premium_amount) as double), 0) as r
    from fct_policy_summary group by 1
), payouts as (
    select policy_id, sum(settlement_amount) as payout from fct_claims where is_settled_claim group by 1
), rep as (
    select p.policy_type,
           cast(coalesce(sum(s.payout), 0) as double) / nullif(cast(sum(p.annual_premium_amount) as double), 0) as r
    from fct_policies p left join payouts s on p.policy_id = s.policy_id group by 1
)
select coalesce(m.policy_type, rep.policy_type) as policy_type, m.r as metric_loss_ratio, rep.r as report_loss_ratio,
       (m.r is null and rep.r is null)
       or coalesce(abs(m.r - rep.r) <= 1e-9 * greatest(abs(m.r), abs(rep.r)), false) as agrees
from m full outer join rep on m.policy_type is not distinct from rep.policy_type
