-- Staged policy statuses outside the documented list.
select policy_status as value, count(*) as n from stg_policies
where policy_status is not null and policy_status not in ('Active', 'Cancelled', 'Expired', 'Pending')
group by 1
