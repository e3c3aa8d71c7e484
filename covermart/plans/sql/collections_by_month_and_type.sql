-- Money collected per transaction month and policy type, each transaction once.
select cast(date_trunc('month', t.transaction_date) as date) as transaction_month, p.policy_type,
       count(*) as transaction_count,
       cast(coalesce(sum(t.transaction_amount) filter (where t.transaction_status = 'Completed'
                                                        and t.transaction_type = 'Premium Payment'), 0)
            as decimal(38,2)) as premium_paid,
       cast(coalesce(sum(t.transaction_amount) filter (where t.transaction_status = 'Completed'
                                                        and t.transaction_type = 'Adjustment'), 0)
            as decimal(38,2)) as adjustments,
       cast(coalesce(sum(t.transaction_amount) filter (where t.transaction_status = 'Completed'
                                                        and t.transaction_type = 'Refund'), 0)
            as decimal(38,2)) as refunds,
       cast(coalesce(sum(t.transaction_amount) filter (where t.transaction_status = 'Completed'), 0)
            as decimal(38,2)) as net_collected
from stg_transactions t left join (select policy_id, min(policy_type) as policy_type from stg_policies group by 1) p on t.policy_id = p.policy_id
group by 1, 2
