-- Every customer row with policy, claim and transaction totals of any status.
with pol as (
    select customer_id, count(*) as n, count(*) filter (where is_active_policy) as active,
           sum(annual_premium_amount) as premium, sum(coverage_amount) as coverage
    from fct_policies group by customer_id
), cl as (
    select customer_id, count(*) as n, sum(claim_amount) as claimed, sum(settlement_amount) as paid
    from fct_claims group by customer_id
), tr as (
    select customer_id, count(*) as n, sum(transaction_amount) as amount
    from fct_transactions group by customer_id
)
select c.customer_id, c.customer_name, c.state_code, c.customer_segment, c.age_band,
       cast(coalesce(pol.n, 0) as bigint) as policy_count,
       cast(coalesce(pol.active, 0) as bigint) as active_policy_count,
       cast(coalesce(pol.premium, 0) as decimal(38,2)) as total_annual_premium,
       cast(coalesce(pol.coverage, 0) as decimal(38,2)) as total_coverage,
       cast(coalesce(cl.n, 0) as bigint) as claim_count,
       cast(coalesce(cl.claimed, 0) as decimal(38,2)) as total_claim_amount,
       cast(coalesce(cl.paid, 0) as decimal(38,2)) as total_settlement_paid,
       cast(coalesce(tr.n, 0) as bigint) as transaction_count,
       cast(coalesce(tr.amount, 0) as decimal(38,2)) as total_transaction_amount,
       cast(coalesce(cl.paid, 0) as double) / nullif(cast(coalesce(pol.premium, 0) as double), 0)
           as customer_loss_ratio
from dim_customers c
left join pol on c.customer_id = pol.customer_id
left join cl on c.customer_id = cl.customer_id
left join tr on c.customer_id = tr.customer_id
order by customer_loss_ratio desc nulls last, c.customer_id nulls last
