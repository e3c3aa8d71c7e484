-- The stg_claims table as the star schema defines it.
select * from stg_claims
