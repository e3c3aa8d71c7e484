-- Settled payouts by holder age band.
select age_band as policy__age_band, cast(sum(total_settlement_paid) as decimal(38,2)) as total_settlement_amount
from fct_policy_summary group by 1
