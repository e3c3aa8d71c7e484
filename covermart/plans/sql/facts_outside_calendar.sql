-- Fact rows dated before 2018-01-01, after 2028-12-31 or NULL, per fact date column.
select 'fct_policies' as table_name, 'policy_start_date' as column_name, count(*) as total_rows,
       count(*) filter (where policy_start_date < date '2018-01-01') as before_calendar,
       count(*) filter (where policy_start_date > date '2028-12-31') as after_calendar,
       count(*) filter (where policy_start_date is null) as null_dates
from fct_policies
union all
select 'fct_claims', 'claim_date', count(*),
       count(*) filter (where claim_date < date '2018-01-01'),
       count(*) filter (where claim_date > date '2028-12-31'),
       count(*) filter (where claim_date is null)
from fct_claims
union all
select 'fct_claims', 'settlement_date', count(*),
       count(*) filter (where settlement_date < date '2018-01-01'),
       count(*) filter (where settlement_date > date '2028-12-31'),
       count(*) filter (where settlement_date is null)
from fct_claims
union all
select 'fct_transactions', 'transaction_date', count(*),
       count(*) filter (where transaction_date < date '2018-01-01'),
       count(*) filter (where transaction_date > date '2028-12-31'),
       count(*) filter (where transaction_date is null)
from fct_transactions
