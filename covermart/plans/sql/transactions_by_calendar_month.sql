-- Transactions per calendar month and weekend flag; dates outside the calendar group as NULL.
select d.year_month, d.is_weekend, count(*) as transaction_count,
       cast(coalesce(sum(t.transaction_amount) filter (where t.is_completed_transaction), 0) as decimal(38,2))
           as completed_amount
from fct_transactions t left join dim_dates d on t.transaction_date = d.date_day
group by 1, 2
