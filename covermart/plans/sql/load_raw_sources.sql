-- Rows read from each raw export, repeats included.
select 'raw_customers' as table_name, count(*) as row_count from raw_customers
union all
select 'raw_policies' as table_name, count(*) as row_count from raw_policies
union all
select 'raw_claims' as table_name, count(*) as row_count from raw_claims
union all
select 'raw_transactions' as table_name, count(*) as row_count from raw_transactions
union all
select 'claim_updates' as table_name, count(*) as row_count from claim_updates
