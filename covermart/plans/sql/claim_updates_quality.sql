-- Change-feed health: copies, deletes, unknown claims, late arrivals, upserts without status.
with d as (select distinct * from claim_updates),
l as (
    select *, max(updated_at) over (partition by claim_id order by change_seq
                                    rows between unbounded preceding and 1 preceding) as newest_before
    from d
)
select (select count(*) from claim_updates) as total_rows,
       (select count(*) from claim_updates) - (select count(distinct change_seq) from claim_updates)
           as duplicate_deliveries,
       (select count(*) from d where change_op = 'delete') as deletes,
       (select count(distinct u.claim_id) from claim_updates u
        where not exists (select 1 from raw_claims r where r.claim_id = u.claim_id)) as new_claims,
       (select count(*) from l where updated_at < newest_before) as late_changes,
       (select count(*) from d where change_op = 'upsert' and claim_status is null) as missing_status_upserts
