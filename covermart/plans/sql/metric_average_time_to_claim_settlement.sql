-- Mean days to settle over settled claims by category.
select claim_category as claim__claim_category,
       avg(days_to_settlement) as average_time_to_claim_settlement
from fct_claims where is_settled_claim group by 1
