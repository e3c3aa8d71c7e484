-- Daily transaction counts and completed amounts over every row, however late.
select transaction_date, count(*) as transaction_count,
       cast(coalesce(sum(transaction_amount) filter (where transaction_status = 'Completed'), 0) as decimal(38,2))
           as completed_amount
from stg_transactions group by 1
