-- Claims filed and settled per calendar weekday name.
select d.day_name, count(*) as claim_count, count(*) filter (where c.is_settled_claim) as settled_claims
from fct_claims c left join dim_dates d on c.claim_date = d.date_day
group by 1
