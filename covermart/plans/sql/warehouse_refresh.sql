-- Refresh report: rows in each built table and how many of its checks fail.
with checks as (
{run_checks}
), sizes as (
    select 'raw' as layer, 'raw_customers' as table_name, count(*) as row_count from raw_customers
    union all
select 'raw' as layer, 'raw_policies' as table_name, count(*) as row_count from raw_policies
    union all
select 'raw' as layer, 'raw_claims' as table_name, count(*) as row_count from raw_claims
    union all
select 'raw' as layer, 'raw_transactions' as table_name, count(*) as row_count from raw_transactions
    union all
select 'staging' as layer, 'stg_customers' as table_name, count(*) as row_count from stg_customers
    union all
select 'staging' as layer, 'stg_policies' as table_name, count(*) as row_count from stg_policies
    union all
select 'staging' as layer, 'stg_claims' as table_name, count(*) as row_count from stg_claims
    union all
select 'staging' as layer, 'stg_transactions' as table_name, count(*) as row_count from stg_transactions
    union all
select 'marts' as layer, 'dim_customers' as table_name, count(*) as row_count from dim_customers
    union all
select 'marts' as layer, 'dim_dates' as table_name, count(*) as row_count from dim_dates
    union all
select 'marts' as layer, 'fct_policies' as table_name, count(*) as row_count from fct_policies
    union all
select 'marts' as layer, 'fct_claims' as table_name, count(*) as row_count from fct_claims
    union all
select 'marts' as layer, 'fct_transactions' as table_name, count(*) as row_count from fct_transactions
    union all
select 'marts' as layer, 'fct_policy_summary' as table_name, count(*) as row_count from fct_policy_summary
)
select s.layer, s.table_name, s.row_count,
       (select count(*) from checks c where c.table_name = s.table_name and c.failures > 0) as failed_checks
from sizes s
