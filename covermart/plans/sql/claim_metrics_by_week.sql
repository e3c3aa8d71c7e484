-- Claims and mean settlement days per filing week starting Monday.
select cast(date_trunc('week', claim_date) as date) as metric_time__week,
       count(claim_id) as claim_count,
       avg(days_to_settlement) filter (where is_settled_claim) as average_time_to_claim_settlement
from fct_claims group by 1
