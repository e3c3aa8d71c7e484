-- All 94 warehouse checks: failures per check (NULL passes expressions).
select *, failures = 0 as passed from (
select 'sources' as layer, 'raw_customers' as table_name, 'unique' as check_name, 'customer_id' as column_name,
       (select count(*) from (select customer_id from raw_customers where customer_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'sources' as layer, 'raw_customers' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from raw_customers where customer_id is null) as failures
union all
select 'sources' as layer, 'raw_customers' as table_name, 'not_null' as check_name, 'customer_name' as column_name,
       (select count(*) from raw_customers where customer_name is null) as failures
union all
select 'sources' as layer, 'raw_policies' as table_name, 'unique' as check_name, 'policy_id' as column_name,
       (select count(*) from (select policy_id from raw_policies where policy_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'sources' as layer, 'raw_policies' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from raw_policies where policy_id is null) as failures
union all
select 'sources' as layer, 'raw_policies' as table_name, 'unique' as check_name, 'policy_number' as column_name,
       (select count(*) from (select policy_number from raw_policies where policy_number is not null group by 1 having count(*) > 1)) as failures
union all
select 'sources' as layer, 'raw_policies' as table_name, 'not_null' as check_name, 'policy_number' as column_name,
       (select count(*) from raw_policies where policy_number is null) as failures
union all
select 'sources' as layer, 'raw_policies' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from raw_policies where customer_id is null) as failures
union all
select 'sources' as layer, 'raw_policies' as table_name, 'relationships' as check_name, 'customer_id' as column_name,
       (select count(*) from raw_policies x where x.customer_id is not null and not exists (select 1 from raw_customers y where y.customer_id = x.customer_id)) as failures
union all
select 'sources' as layer, 'raw_claims' as table_name, 'unique' as check_name, 'claim_id' as column_name,
       (select count(*) from (select claim_id from raw_claims where claim_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'sources' as layer, 'raw_claims' as table_name, 'not_null' as check_name, 'claim_id' as column_name,
       (select count(*) from raw_claims where claim_id is null) as failures
union all
select 'sources' as layer, 'raw_claims' as table_name, 'unique' as check_name, 'claim_number' as column_name,
       (select count(*) from (select claim_number from raw_claims where claim_number is not null group by 1 having count(*) > 1)) as failures
union all
select 'sources' as layer, 'raw_claims' as table_name, 'not_null' as check_name, 'claim_number' as column_name,
       (select count(*) from raw_claims where claim_number is null) as failures
union all
select 'sources' as layer, 'raw_claims' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from raw_claims where policy_id is null) as failures
union all
select 'sources' as layer, 'raw_claims' as table_name, 'relationships' as check_name, 'policy_id' as column_name,
       (select count(*) from raw_claims x where x.policy_id is not null and not exists (select 1 from raw_policies y where y.policy_id = x.policy_id)) as failures
union all
select 'sources' as layer, 'raw_transactions' as table_name, 'unique' as check_name, 'transaction_id' as column_name,
       (select count(*) from (select transaction_id from raw_transactions where transaction_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'sources' as layer, 'raw_transactions' as table_name, 'not_null' as check_name, 'transaction_id' as column_name,
       (select count(*) from raw_transactions where transaction_id is null) as failures
union all
select 'sources' as layer, 'raw_transactions' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from raw_transactions where policy_id is null) as failures
union all
select 'sources' as layer, 'raw_transactions' as table_name, 'relationships' as check_name, 'policy_id' as column_name,
       (select count(*) from raw_transactions x where x.policy_id is not null and not exists (select 1 from raw_policies y where y.policy_id = x.policy_id)) as failures
union all
select 'staging' as layer, 'stg_customers' as table_name, 'unique' as check_name, 'customer_id' as column_name,
       (select count(*) from (select customer_id from stg_customers where customer_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'staging' as layer, 'stg_customers' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from stg_customers where customer_id is null) as failures
union all
select 'staging' as layer, 'stg_customers' as table_name, 'not_null' as check_name, 'customer_name' as column_name,
       (select count(*) from stg_customers where customer_name is null) as failures
union all
select 'staging' as layer, 'stg_policies' as table_name, 'unique' as check_name, 'policy_id' as column_name,
       (select count(*) from (select policy_id from stg_policies where policy_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'staging' as layer, 'stg_policies' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from stg_policies where policy_id is null) as failures
union all
select 'staging' as layer, 'stg_policies' as table_name, 'unique' as check_name, 'policy_number' as column_name,
       (select count(*) from (select policy_number from stg_policies where policy_number is not null group by 1 having count(*) > 1)) as failures
union all
select 'staging' as layer, 'stg_policies' as table_name, 'not_null' as check_name, 'policy_number' as column_name,
       (select count(*) from stg_policies where policy_number is null) as failures
union all
select 'staging' as layer, 'stg_policies' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from stg_policies where customer_id is null) as failures
union all
select 'staging' as layer, 'stg_policies' as table_name, 'relationships' as check_name, 'customer_id' as column_name,
       (select count(*) from stg_policies x where x.customer_id is not null and not exists (select 1 from stg_customers y where y.customer_id = x.customer_id)) as failures
union all
select 'staging' as layer, 'stg_policies' as table_name, 'not_null' as check_name, 'policy_type' as column_name,
       (select count(*) from stg_policies where policy_type is null) as failures
union all
select 'staging' as layer, 'stg_policies' as table_name, 'not_null' as check_name, 'policy_status' as column_name,
       (select count(*) from stg_policies where policy_status is null) as failures
union all
select 'staging' as layer, 'stg_claims' as table_name, 'unique' as check_name, 'claim_id' as column_name,
       (select count(*) from (select claim_id from stg_claims where claim_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'staging' as layer, 'stg_claims' as table_name, 'not_null' as check_name, 'claim_id' as column_name,
       (select count(*) from stg_claims where claim_id is null) as failures
union all
select 'staging' as layer, 'stg_claims' as table_name, 'unique' as check_name, 'claim_number' as column_name,
       (select count(*) from (select claim_number from stg_claims where claim_number is not null group by 1 having count(*) > 1)) as failures
union all
select 'staging' as layer, 'stg_claims' as table_name, 'not_null' as check_name, 'claim_number' as column_name,
       (select count(*) from stg_claims where claim_number is null) as failures
union all
select 'staging' as layer, 'stg_claims' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from stg_claims where policy_id is null) as failures
union all
select 'staging' as layer, 'stg_claims' as table_name, 'relationships' as check_name, 'policy_id' as column_name,
       (select count(*) from stg_claims x where x.policy_id is not null and not exists (select 1 from stg_policies y where y.policy_id = x.policy_id)) as failures
union all
select 'staging' as layer, 'stg_claims' as table_name, 'not_null' as check_name, 'claim_status' as column_name,
       (select count(*) from stg_claims where claim_status is null) as failures
union all
select 'staging' as layer, 'stg_transactions' as table_name, 'unique' as check_name, 'transaction_id' as column_name,
       (select count(*) from (select transaction_id from stg_transactions where transaction_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'staging' as layer, 'stg_transactions' as table_name, 'not_null' as check_name, 'transaction_id' as column_name,
       (select count(*) from stg_transactions where transaction_id is null) as failures
union all
select 'staging' as layer, 'stg_transactions' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from stg_transactions where policy_id is null) as failures
union all
select 'staging' as layer, 'stg_transactions' as table_name, 'relationships' as check_name, 'policy_id' as column_name,
       (select count(*) from stg_transactions x where x.policy_id is not null and not exists (select 1 from stg_policies y where y.policy_id = x.policy_id)) as failures
union all
select 'staging' as layer, 'stg_transactions' as table_name, 'not_null' as check_name, 'transaction_type' as column_name,
       (select count(*) from stg_transactions where transaction_type is null) as failures
union all
select 'staging' as layer, 'stg_transactions' as table_name, 'not_null' as check_name, 'transaction_status' as column_name,
       (select count(*) from stg_transactions where transaction_status is null) as failures
union all
select 'marts' as layer, 'dim_customers' as table_name, 'unique' as check_name, 'customer_id' as column_name,
       (select count(*) from (select customer_id from dim_customers where customer_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'marts' as layer, 'dim_customers' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from dim_customers where customer_id is null) as failures
union all
select 'marts' as layer, 'dim_customers' as table_name, 'not_null' as check_name, 'age_band' as column_name,
       (select count(*) from dim_customers where age_band is null) as failures
union all
select 'marts' as layer, 'dim_customers' as table_name, 'accepted_values' as check_name, 'age_band' as column_name,
       (select count(distinct age_band) from dim_customers where age_band is not null and age_band not in ('18-29', '30-44', '45-59', '60+', 'Unknown')) as failures
union all
select 'marts' as layer, 'dim_dates' as table_name, 'unique' as check_name, 'date_day' as column_name,
       (select count(*) from (select date_day from dim_dates where date_day is not null group by 1 having count(*) > 1)) as failures
union all
select 'marts' as layer, 'dim_dates' as table_name, 'not_null' as check_name, 'date_day' as column_name,
       (select count(*) from dim_dates where date_day is null) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'unique' as check_name, 'policy_id' as column_name,
       (select count(*) from (select policy_id from fct_policies where policy_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from fct_policies where policy_id is null) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'unique' as check_name, 'policy_number' as column_name,
       (select count(*) from (select policy_number from fct_policies where policy_number is not null group by 1 having count(*) > 1)) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'not_null' as check_name, 'policy_number' as column_name,
       (select count(*) from fct_policies where policy_number is null) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from fct_policies where customer_id is null) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'relationships' as check_name, 'customer_id' as column_name,
       (select count(*) from fct_policies x where x.customer_id is not null and not exists (select 1 from dim_customers y where y.customer_id = x.customer_id)) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'not_null' as check_name, 'policy_type' as column_name,
       (select count(*) from fct_policies where policy_type is null) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'not_null' as check_name, 'policy_status' as column_name,
       (select count(*) from fct_policies where policy_status is null) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'not_null' as check_name, 'is_active_policy' as column_name,
       (select count(*) from fct_policies where is_active_policy is null) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'expression' as check_name, 'coverage_amount >= 0' as column_name,
       (select count(*) from fct_policies where not (coverage_amount >= 0)) as failures
union all
select 'marts' as layer, 'fct_policies' as table_name, 'expression' as check_name, 'annual_premium_amount >= 0' as column_name,
       (select count(*) from fct_policies where not (annual_premium_amount >= 0)) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'unique' as check_name, 'claim_id' as column_name,
       (select count(*) from (select claim_id from fct_claims where claim_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'not_null' as check_name, 'claim_id' as column_name,
       (select count(*) from fct_claims where claim_id is null) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'unique' as check_name, 'claim_number' as column_name,
       (select count(*) from (select claim_number from fct_claims where claim_number is not null group by 1 having count(*) > 1)) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'not_null' as check_name, 'claim_number' as column_name,
       (select count(*) from fct_claims where claim_number is null) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from fct_claims where policy_id is null) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'relationships' as check_name, 'policy_id' as column_name,
       (select count(*) from fct_claims x where x.policy_id is not null and not exists (select 1 from fct_policies y where y.policy_id = x.policy_id)) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from fct_claims where customer_id is null) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'relationships' as check_name, 'customer_id' as column_name,
       (select count(*) from fct_claims x where x.customer_id is not null and not exists (select 1 from dim_customers y where y.customer_id = x.customer_id)) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'not_null' as check_name, 'claim_status' as column_name,
       (select count(*) from fct_claims where claim_status is null) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'not_null' as check_name, 'claim_date' as column_name,
       (select count(*) from fct_claims where claim_date is null) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'not_null' as check_name, 'is_settled_claim' as column_name,
       (select count(*) from fct_claims where is_settled_claim is null) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'expression' as check_name, 'claim_amount >= 0' as column_name,
       (select count(*) from fct_claims where not (claim_amount >= 0)) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'expression' as check_name, 'settlement_amount >= 0' as column_name,
       (select count(*) from fct_claims where not (settlement_amount >= 0)) as failures
union all
select 'marts' as layer, 'fct_claims' as table_name, 'expression' as check_name, 'settlement_date >= claim_date' as column_name,
       (select count(*) from fct_claims where not (settlement_date >= claim_date) and (settlement_date is not null)) as failures
union all
select 'marts' as layer, 'fct_policy_summary' as table_name, 'unique' as check_name, 'policy_id' as column_name,
       (select count(*) from (select policy_id from fct_policy_summary where policy_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'marts' as layer, 'fct_policy_summary' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from fct_policy_summary where policy_id is null) as failures
union all
select 'marts' as layer, 'fct_policy_summary' as table_name, 'unique' as check_name, 'policy_number' as column_name,
       (select count(*) from (select policy_number from fct_policy_summary where policy_number is not null group by 1 having count(*) > 1)) as failures
union all
select 'marts' as layer, 'fct_policy_summary' as table_name, 'not_null' as check_name, 'policy_number' as column_name,
       (select count(*) from fct_policy_summary where policy_number is null) as failures
union all
select 'marts' as layer, 'fct_policy_summary' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from fct_policy_summary where customer_id is null) as failures
union all
select 'marts' as layer, 'fct_policy_summary' as table_name, 'relationships' as check_name, 'customer_id' as column_name,
       (select count(*) from fct_policy_summary x where x.customer_id is not null and not exists (select 1 from dim_customers y where y.customer_id = x.customer_id)) as failures
union all
select 'marts' as layer, 'fct_policy_summary' as table_name, 'not_null' as check_name, 'policy_type' as column_name,
       (select count(*) from fct_policy_summary where policy_type is null) as failures
union all
select 'marts' as layer, 'fct_policy_summary' as table_name, 'not_null' as check_name, 'policy_status' as column_name,
       (select count(*) from fct_policy_summary where policy_status is null) as failures
union all
select 'marts' as layer, 'fct_policy_summary' as table_name, 'not_null' as check_name, 'is_active_policy' as column_name,
       (select count(*) from fct_policy_summary where is_active_policy is null) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'unique' as check_name, 'transaction_id' as column_name,
       (select count(*) from (select transaction_id from fct_transactions where transaction_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'not_null' as check_name, 'transaction_id' as column_name,
       (select count(*) from fct_transactions where transaction_id is null) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from fct_transactions where policy_id is null) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'relationships' as check_name, 'policy_id' as column_name,
       (select count(*) from fct_transactions x where x.policy_id is not null and not exists (select 1 from fct_policies y where y.policy_id = x.policy_id)) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from fct_transactions where customer_id is null) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'relationships' as check_name, 'customer_id' as column_name,
       (select count(*) from fct_transactions x where x.customer_id is not null and not exists (select 1 from dim_customers y where y.customer_id = x.customer_id)) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'not_null' as check_name, 'transaction_type' as column_name,
       (select count(*) from fct_transactions where transaction_type is null) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'not_null' as check_name, 'transaction_status' as column_name,
       (select count(*) from fct_transactions where transaction_status is null) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'not_null' as check_name, 'transaction_date' as column_name,
       (select count(*) from fct_transactions where transaction_date is null) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'not_null' as check_name, 'is_completed_transaction' as column_name,
       (select count(*) from fct_transactions where is_completed_transaction is null) as failures
union all
select 'marts' as layer, 'fct_transactions' as table_name, 'expression' as check_name, 'transaction_amount >= 0' as column_name,
       (select count(*) from fct_transactions where not (transaction_amount >= 0) and (transaction_type = 'Premium Payment')) as failures
)
