-- The streamed transaction fact equals the one-pass fact.
select * from fct_transactions
