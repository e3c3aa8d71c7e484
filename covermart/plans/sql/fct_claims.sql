-- The fct_claims table as the star schema defines it.
select * from fct_claims
