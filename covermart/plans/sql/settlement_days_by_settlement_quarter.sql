-- Settled claims and mean days to settle per settlement quarter.
select cast(date_trunc('quarter', settlement_date) as date) as claim__settlement_date__quarter,
       count(*) as settled_claims,
       avg(days_to_settlement) as average_time_to_claim_settlement
from fct_claims where is_settled_claim group by 1
