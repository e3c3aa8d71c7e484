-- Claim fact rows with a negative settlement amount.
select * from fct_claims where settlement_amount < 0
