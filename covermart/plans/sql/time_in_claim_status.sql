-- Stays of claims in a status: versions of one status that follow each other without a gap.
with changes as (
    select distinct claim_id, change_seq, change_op, updated_at, claim_status from claim_updates
),
versions as (
    select *, lead(updated_at) over (partition by claim_id order by updated_at, change_seq) as until from changes
),
held as (
    select claim_id, claim_status, updated_at as since, until from versions
    where change_op = 'upsert' and (until is null or until > updated_at)
),
parted as (
    select *,
        coalesce(lag(until) over c = since and lag(claim_status) over c is not distinct from claim_status, false) as goes_on,
        coalesce(lead(since) over c = until, false) as followed,
        lead(claim_status) over c as after
    from held window c as (partition by claim_id order by since)
),
numbered as (
    select *, sum(if(goes_on, 0, 1)) over (partition by claim_id order by since) as stay from parted
),
stays as (
    select claim_status, min(since) as since, arg_max(followed, since) as followed,
        max(case when after is distinct from claim_status or not followed then after end) as after,
        case when count(*) = count(until) then max(until) end as until
    from numbered group by claim_id, stay, claim_status
),
told as (
    select claim_status,
        case when until is null then 'none' when followed then 'change' else 'delete' end as ended_by,
        case when until is not null and followed then after end as next_status,
        (epoch_us(until) - epoch_us(since)) / 86400000000.0 as days
    from stays
)
select claim_status, ended_by, next_status, count(*) as stay_count, avg(days)::double as avg_days,
    quantile_disc(days, 0.5)::double as median_days
from told group by all
