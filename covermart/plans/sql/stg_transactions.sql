-- The stg_transactions table as the star schema defines it.
select * from stg_transactions
