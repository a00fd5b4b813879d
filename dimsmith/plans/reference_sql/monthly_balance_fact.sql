-- Average, lowest, highest and last day balance per month, account and currency.
with d as (
    select ar_id, ccy_id, snap_dt, sum(cls_bal_fcy) as bal from ar_tvr_smy s
    where exists (select 1 from ar where ar.ar_id = s.ar_id and ar.snap_dt = s.snap_dt) group by all
)
select (year(snap_dt) * 100 + month(snap_dt))::int as month_id, ar_id, ccy_id, count(*) as days, sum(bal)::double / count(*) as avg_fcy,
       min(bal)::decimal(38,2) as min_fcy, max(bal)::decimal(38,2) as max_fcy, arg_max(bal, snap_dt)::decimal(38,2) as last_fcy
from d where bal is not null group by 1, 2, 3
