-- The fct_policies table as the star schema defines it.
select * from fct_policies
