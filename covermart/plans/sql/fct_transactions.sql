-- The fct_transactions table as the star schema defines it.
select * from fct_transactions
