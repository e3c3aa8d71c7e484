-- Claims and settled claims per month of filing.
select cast(date_trunc('month', claim_date) as date) as metric_time__month,
       count(claim_id) as claim_count,
       count(*) filter (where is_settled_claim) as settled_claims
from fct_claims group by 1
