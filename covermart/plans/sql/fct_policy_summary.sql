-- The fct_policy_summary table as the star schema defines it.
select * from fct_policy_summary
