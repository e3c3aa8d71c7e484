-- Claim metrics by the type of each matching policy summary row.
select s.policy_type as policy__policy_type,
       count(c.claim_id) as claim_count,
       count(*) filter (where c.is_settled_claim) as settled_claims,
       avg(c.days_to_settlement) filter (where c.is_settled_claim) as average_time_to_claim_settlement
from fct_claims c left join fct_policy_summary s on c.policy_id = s.policy_id
group by 1
