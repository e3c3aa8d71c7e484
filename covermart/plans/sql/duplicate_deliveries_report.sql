-- Repeated rows and ids with conflicting rows per raw table.
select 'raw_customers' as table_name, (select count(*) from raw_customers) as total_rows,
       (select count(*) from (select distinct * from raw_customers)) as distinct_rows,
       (select count(*) from raw_customers) - (select count(*) from (select distinct * from raw_customers))
           as repeated_rows,
       (select count(*) from (select customer_id from (select distinct * from raw_customers)
                              where customer_id is not null group by 1 having count(*) >= 2)) as conflicting_ids
union all
select 'raw_policies', (select count(*) from raw_policies),
       (select count(*) from (select distinct * from raw_policies)),
       (select count(*) from raw_policies) - (select count(*) from (select distinct * from raw_policies)),
       (select count(*) from (select policy_id from (select distinct * from raw_policies)
                              where policy_id is not null group by 1 having count(*) >= 2))
union all
select 'raw_claims', (select count(*) from raw_claims),
       (select count(*) from (select distinct * from raw_claims)),
       (select count(*) from raw_claims) - (select count(*) from (select distinct * from raw_claims)),
       (select count(*) from (select claim_id from (select distinct * from raw_claims)
                              where claim_id is not null group by 1 having count(*) >= 2))
union all
select 'raw_transactions', (select count(*) from raw_transactions),
       (select count(*) from (select distinct * from raw_transactions)),
       (select count(*) from raw_transactions) - (select count(*) from (select distinct * from raw_transactions)),
       (select count(*) from (select transaction_id from (select distinct * from raw_transactions)
                              where transaction_id is not null group by 1 having count(*) >= 2))
