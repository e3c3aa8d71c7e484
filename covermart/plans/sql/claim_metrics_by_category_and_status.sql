-- Claim metrics per category and status.
select claim_category as claim__claim_category, claim_status as claim__claim_status,
       count(claim_id) as claim_count,
       count(*) filter (where is_settled_claim) as settled_claims,
       avg(days_to_settlement) filter (where is_settled_claim) as average_time_to_claim_settlement
from fct_claims group by 1, 2
