-- Staged policies with a NULL status.
select * from stg_policies where policy_status is null
