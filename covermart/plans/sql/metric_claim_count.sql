-- Claim count by category.
select claim_category as claim__claim_category, count(claim_id) as claim_count
from fct_claims group by 1
