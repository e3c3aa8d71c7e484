-- Written premium by customer segment.
select customer_segment as policy__customer_segment,
       cast(sum(annual_premium_amount) as decimal(38,2)) as total_annual_premium
from fct_policy_summary group by 1
