-- Settlement-time report over the claims as they stand after the change feed.
with latest as (
    select * from (
        select *, row_number() over (partition by claim_id order by updated_at desc, change_seq desc) as rn
        from claim_updates
    ) where rn = 1
), merged as (
    select * from stg_claims s where not exists (select 1 from latest l where l.claim_id = s.claim_id)
    union all
    select claim_id, policy_id, claim_number, claim_category, claim_status,
           cast(claim_amount as decimal(18,2)), cast(settlement_amount as decimal(18,2)),
           cast(claim_date as date), cast(settlement_date as date),
           cast(cast(days_to_settlement as decimal(12,0)) as integer)
    from latest where change_op = 'upsert'
), current_claims as (
    select c.claim_category, c.days_to_settlement
    from merged c left join stg_policies p on c.policy_id = p.policy_id
    where c.claim_status = 'Settled'
)
select coalesce(claim_category, 'ALL') as claim_category,
       count(*) as settled_claim_count,
       case when count(days_to_settlement) > 0 then
           sign(sum(days_to_settlement))
           * ((20 * abs(sum(days_to_settlement)) + count(days_to_settlement)) // (2 * count(days_to_settlement)))
           / 10.0 end as avg_days_to_settlement,
       min(days_to_settlement) as min_days_to_settlement,
       max(days_to_settlement) as max_days_to_settlement
from current_claims
group by rollup (claim_category)
order by 1, 2
