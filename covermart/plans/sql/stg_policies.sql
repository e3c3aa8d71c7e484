-- The stg_policies table as the star schema defines it.
select * from stg_policies
