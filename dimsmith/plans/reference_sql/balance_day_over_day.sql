-- Each arrangement's daily balance against the calendar day before.
with b as (
    select ar_id, snap_dt, sum(cls_bal_lcy)::decimal(38,2) as bal from ar_tvr_smy group by ar_id, snap_dt
)
select b.ar_id, b.snap_dt, b.bal, p.bal as prev_bal, (b.bal - p.bal)::decimal(38,2) as delta
from b left join b p on p.ar_id = b.ar_id and p.snap_dt = b.snap_dt - 1
where b.snap_dt > (select min(snap_dt) from ar_tvr_smy)
