-- Days from policy start to first claim per policy type.
with policies as (
    select policy_id, min(policy_type) as policy_type, min(policy_start_date) as started from stg_policies group by 1
),
lags as (
    select policy_type, min(c.claim_date) - started as lag
    from policies left join stg_claims c using (policy_id) group by policy_id, policy_type, started
)
select policy_type, count(*) as policy_count, count(lag) as claimed_policy_count,
       cast(min(lag) as integer) as min_lag_days,
       cast(quantile_disc(lag, 0.1) as integer) as p10_lag_days,
       cast(quantile_disc(lag, 0.5) as integer) as median_lag_days,
       avg(lag) as avg_lag_days
from lags group by 1
