-- Open claims per category valued at the payout-to-claimed ratio of its settled claims.
with per_category as (
    select claim_category,
           sum(settlement_amount) filter (where claim_status = 'Settled' and claim_amount is not null
                                           and settlement_amount is not null) as paid,
           sum(claim_amount) filter (where claim_status = 'Settled' and claim_amount is not null
                                      and settlement_amount is not null) as claimed,
           count(*) filter (where claim_status in ('Open', 'In Review', 'Pending')) as open_claims,
           cast(coalesce(sum(claim_amount) filter (where claim_status in ('Open', 'In Review', 'Pending')), 0)
                as decimal(38,2)) as open_claimed
    from stg_claims group by 1
)
select claim_category, open_claims, open_claimed,
       cast(paid as double) / nullif(cast(claimed as double), 0) as payout_ratio,
       cast(open_claimed as double) * (cast(paid as double) / nullif(cast(claimed as double), 0))
           as estimated_outstanding
from per_category
