-- The 19 source-layer checks: failures per check (NULL passes expressions).
select *, failures = 0 as passed from (
select 'raw_customers' as table_name, 'unique' as check_name, 'customer_id' as column_name,
       (select count(*) from (select customer_id from raw_customers where customer_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'raw_customers' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from raw_customers where customer_id is null) as failures
union all
select 'raw_customers' as table_name, 'not_null' as check_name, 'customer_name' as column_name,
       (select count(*) from raw_customers where customer_name is null) as failures
union all
select 'raw_policies' as table_name, 'unique' as check_name, 'policy_id' as column_name,
       (select count(*) from (select policy_id from raw_policies where policy_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'raw_policies' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from raw_policies where policy_id is null) as failures
union all
select 'raw_policies' as table_name, 'unique' as check_name, 'policy_number' as column_name,
       (select count(*) from (select policy_number from raw_policies where policy_number is not null group by 1 having count(*) > 1)) as failures
union all
select 'raw_policies' as table_name, 'not_null' as check_name, 'policy_number' as column_name,
       (select count(*) from raw_policies where policy_number is null) as failures
union all
select 'raw_policies' as table_name, 'not_null' as check_name, 'customer_id' as column_name,
       (select count(*) from raw_policies where customer_id is null) as failures
union all
select 'raw_policies' as table_name, 'relationships' as check_name, 'customer_id' as column_name,
       (select count(*) from raw_policies x where x.customer_id is not null and not exists (select 1 from raw_customers y where y.customer_id = x.customer_id)) as failures
union all
select 'raw_claims' as table_name, 'unique' as check_name, 'claim_id' as column_name,
       (select count(*) from (select claim_id from raw_claims where claim_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'raw_claims' as table_name, 'not_null' as check_name, 'claim_id' as column_name,
       (select count(*) from raw_claims where claim_id is null) as failures
union all
select 'raw_claims' as table_name, 'unique' as check_name, 'claim_number' as column_name,
       (select count(*) from (select claim_number from raw_claims where claim_number is not null group by 1 having count(*) > 1)) as failures
union all
select 'raw_claims' as table_name, 'not_null' as check_name, 'claim_number' as column_name,
       (select count(*) from raw_claims where claim_number is null) as failures
union all
select 'raw_claims' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from raw_claims where policy_id is null) as failures
union all
select 'raw_claims' as table_name, 'relationships' as check_name, 'policy_id' as column_name,
       (select count(*) from raw_claims x where x.policy_id is not null and not exists (select 1 from raw_policies y where y.policy_id = x.policy_id)) as failures
union all
select 'raw_transactions' as table_name, 'unique' as check_name, 'transaction_id' as column_name,
       (select count(*) from (select transaction_id from raw_transactions where transaction_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'raw_transactions' as table_name, 'not_null' as check_name, 'transaction_id' as column_name,
       (select count(*) from raw_transactions where transaction_id is null) as failures
union all
select 'raw_transactions' as table_name, 'not_null' as check_name, 'policy_id' as column_name,
       (select count(*) from raw_transactions where policy_id is null) as failures
union all
select 'raw_transactions' as table_name, 'relationships' as check_name, 'policy_id' as column_name,
       (select count(*) from raw_transactions x where x.policy_id is not null and not exists (select 1 from raw_policies y where y.policy_id = x.policy_id)) as failures
)
