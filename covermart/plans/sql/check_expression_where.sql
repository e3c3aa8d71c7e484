-- Premium payments with a negative amount.
select * from fct_transactions where transaction_type = 'Premium Payment' and transaction_amount < 0
