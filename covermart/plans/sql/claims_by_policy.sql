-- The claims_by_policy table as the star schema defines it.
select * from claims_by_policy
