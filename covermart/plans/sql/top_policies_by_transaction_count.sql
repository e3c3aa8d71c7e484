-- The 20 policies with the most transactions and their share of all transaction rows.
select cast(row_number() over (order by transaction_count desc, policy_id) as integer) as rank,
       policy_id, transaction_count, total_premium_paid, total_net_premium_collected,
       cast(transaction_count as double) / (select count(*) from fct_transactions) as share
from transactions_by_policy where policy_id is not null
order by rank limit 20
