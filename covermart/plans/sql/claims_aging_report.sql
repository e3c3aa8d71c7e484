-- Open claims by days since filing, as of the latest filing date.
with as_of as (select max(claim_date) as d from stg_claims),
aged as (
    select c.*, (select d from as_of) - c.claim_date as age
    from stg_claims c
    where c.claim_status in ('Open', 'In Review', 'Pending')
)
select case when age is null then null
            when age <= 30 then '0-30'
            when age <= 90 then '31-90'
            when age <= 180 then '91-180'
            when age <= 365 then '181-365'
            else 'over 365' end as age_bucket,
       count(*) as open_claims,
       cast(coalesce(sum(claim_amount), 0) as decimal(38,2)) as amount_claimed
from aged where age is null or age >= 0
group by 1
