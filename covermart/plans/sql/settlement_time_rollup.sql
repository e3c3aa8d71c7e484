-- Settled claims per category plus a total, mean days rounded half away from zero to one decimal.
select coalesce(claim_category, 'ALL') as claim_category,
       count(*) as settled_claim_count,
       case when count(days_to_settlement) > 0 then
           sign(sum(days_to_settlement))
           * ((20 * abs(sum(days_to_settlement)) + count(days_to_settlement)) // (2 * count(days_to_settlement)))
           / 10.0 end as avg_days_to_settlement,
       min(days_to_settlement) as min_days_to_settlement,
       max(days_to_settlement) as max_days_to_settlement
from fct_claims where is_settled_claim
group by rollup (claim_category)
order by 1, 2
