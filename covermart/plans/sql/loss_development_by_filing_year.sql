-- Settled payouts per filing year by months from filing to settlement, with running totals.
with cells as (
    select cast(date_trunc('year', claim_date) as date) as filing_year,
           cast(date_diff('month', date_trunc('month', claim_date), date_trunc('month', settlement_date)) as integer)
               as development_month,
           count(*) as settled_claims,
           cast(coalesce(sum(settlement_amount), 0) as decimal(38,2)) as paid
    from stg_claims
    where claim_status = 'Settled' and claim_date is not null and settlement_date is not null
    group by 1, 2
)
select filing_year, development_month, settled_claims, paid,
       cast(sum(paid) over (partition by filing_year order by development_month
                            rows between unbounded preceding and current row) as decimal(38,2)) as cumulative_paid
from cells
