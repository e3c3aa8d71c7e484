-- Settled claims by category, 0 where none settled.
select claim_category as claim__claim_category, count(*) filter (where is_settled_claim) as settled_claims
from fct_claims group by 1
