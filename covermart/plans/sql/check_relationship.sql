-- Claim fact rows whose non-NULL policy id matches no policy.
select c.* from fct_claims c
where c.policy_id is not null and not exists (select 1 from fct_policies p where p.policy_id = c.policy_id)
