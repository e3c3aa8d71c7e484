-- Policies per start year and how many lapsed, were cancelled or expired; a repeated policy id counts once.
with ranked as (
    select policy_start_date, policy_status,
           row_number() over (partition by policy_id order by policy_start_date desc nulls last,
                              coalesce(policy_status in ('Lapsed', 'Cancelled', 'Expired'), false) desc,
                              policy_status desc nulls last) as place
    from fct_policies
)
select cast(date_trunc('year', policy_start_date) as date) as start_year,
       count(*) as policy_count,
       count(*) filter (where policy_status = 'Lapsed') as lapsed,
       count(*) filter (where policy_status = 'Cancelled') as cancelled,
       count(*) filter (where policy_status = 'Expired') as expired,
       cast(count(*) filter (where policy_status in ('Lapsed', 'Cancelled', 'Expired')) as double) / count(*)
           as attrition_rate
from ranked where place = 1 group by 1
