-- The transactions_by_policy table as the star schema defines it.
select * from transactions_by_policy
