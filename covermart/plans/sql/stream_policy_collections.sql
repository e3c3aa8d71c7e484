-- Streamed per-policy collections equal the one-pass roll-up.
select * from transactions_by_policy
