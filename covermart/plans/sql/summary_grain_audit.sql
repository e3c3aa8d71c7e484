-- Policies with several summary rows and the cause: repeated policy rows, repeated holders or both.
with s as (
    select policy_id, count(*) as summary_rows from fct_policy_summary
    where policy_id is not null group by 1 having count(*) > 1
), h as (
    select customer_id, count(*) as n from dim_customers where customer_id is not null group by 1
), p as (
    select f.policy_id, count(*) as policy_rows, coalesce(max(h.n), 0) as holder_rows
    from fct_policies f left join h on f.customer_id = h.customer_id
    where f.policy_id is not null group by 1
)
select s.policy_id, s.summary_rows, p.policy_rows, p.holder_rows,
       case when p.policy_rows > 1 and p.holder_rows > 1 then 'both'
            when p.policy_rows > 1 then 'repeated policy'
            when p.holder_rows > 1 then 'repeated holder' end as cause
from s join p on s.policy_id = p.policy_id
