-- The dim_customers table as the star schema defines it.
select * from dim_customers
