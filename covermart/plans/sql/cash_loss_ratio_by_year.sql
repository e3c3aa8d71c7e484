-- Payouts against premium collected per calendar year and policy type, by the date money moved.
with types as (select policy_id, min(policy_type) as policy_type from stg_policies group by 1),
moved as (
    select year(t.transaction_date) as y, t.policy_id, t.transaction_amount as collected, 0 as paid
    from stg_transactions t where t.transaction_status = 'Completed'
    union all
    select year(c.settlement_date), c.policy_id, 0, c.settlement_amount
    from stg_claims c where c.claim_status = 'Settled'
),
sums as (
    select cast(y as integer) as calendar_year, policy_type,
           cast(coalesce(sum(collected), 0) as decimal(38,2)) as net_premium_collected,
           cast(coalesce(sum(paid), 0) as decimal(38,2)) as total_settlement_paid
    from moved left join types using (policy_id) group by 1, 2
)
select *, cast(total_settlement_paid as double) / nullif(cast(net_premium_collected as double), 0) as cash_loss_ratio
from sums
