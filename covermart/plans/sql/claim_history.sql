-- Every version of each changed claim with the time span in which it held.
with changes as (select distinct * from claim_updates),
followed as (
    select *, lead(updated_at) over (partition by claim_id order by updated_at, change_seq) as next_at from changes
)
select change_seq, claim_id, policy_id, claim_number, claim_category, claim_status,
       cast(claim_amount as decimal(18,2)) as claim_amount, cast(settlement_amount as decimal(18,2)) as settlement_amount,
       cast(claim_date as date) as claim_date, cast(settlement_date as date) as settlement_date,
       cast(cast(days_to_settlement as decimal(12,0)) as integer) as days_to_settlement,
       updated_at at time zone 'UTC' as valid_from, next_at at time zone 'UTC' as valid_to, next_at is null as is_current
from followed where change_op = 'upsert' and (next_at is null or next_at <> updated_at)
