-- The stg_customers table as the star schema defines it.
select * from stg_customers
