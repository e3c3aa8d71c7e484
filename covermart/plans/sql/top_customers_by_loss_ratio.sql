-- The 100 customer rows with the highest loss ratio.
with pol as (
    select customer_id, count(*) as n, sum(annual_premium_amount) as premium
    from fct_policies group by customer_id
), cl as (
    select customer_id, sum(settlement_amount) as paid from fct_claims group by customer_id
), c360 as (
    select c.customer_id, c.customer_name, c.state_code, c.customer_segment,
           cast(coalesce(pol.n, 0) as bigint) as policy_count,
           cast(coalesce(pol.premium, 0) as decimal(38,2)) as total_annual_premium,
           cast(coalesce(cl.paid, 0) as decimal(38,2)) as total_settlement_paid,
           cast(coalesce(cl.paid, 0) as double) / nullif(cast(coalesce(pol.premium, 0) as double), 0)
               as customer_loss_ratio
    from dim_customers c
    left join pol on c.customer_id = pol.customer_id
    left join cl on c.customer_id = cl.customer_id
)
select cast(row_number() over (order by customer_loss_ratio desc, customer_id, customer_name nulls last,
                                     state_code nulls last, customer_segment nulls last, policy_count) as integer)
           as rank,
       customer_id, customer_name, state_code, customer_segment, policy_count,
       total_annual_premium, total_settlement_paid, customer_loss_ratio
from c360 where customer_loss_ratio is not null
order by rank limit 100
