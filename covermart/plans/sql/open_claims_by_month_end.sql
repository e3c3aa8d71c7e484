-- Claims opened, closed and still open at each month end.
with spans as (
    select claim_date as opened, greatest(settlement_date, claim_date) as closed, coalesce(claim_amount, 0) as amount
    from (select * from stg_claims where claim_date is not null and settlement_date is not null)
    union all
    select claim_date, null, coalesce(claim_amount, 0)
    from stg_claims where claim_date is not null and settlement_date is null
),
months as (
    select last_day(unnest(generate_series(date_trunc('month', min(opened)), date_trunc('month', max(opened)),
                                           interval 1 month))::date) as month_end
    from spans
)
select month_end,
       count(*) filter (where last_day(opened) = month_end) as opened_claims,
       count(*) filter (where last_day(closed) = month_end) as closed_claims,
       count(*) filter (where opened <= month_end and (closed is null or closed > month_end)) as open_claims,
       cast(coalesce(sum(amount) filter (where opened <= month_end and (closed is null or closed > month_end)), 0)
            as decimal(38,2)) as open_claim_amount
from months cross join spans group by 1
