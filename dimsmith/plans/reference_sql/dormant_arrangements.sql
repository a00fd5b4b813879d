-- Arrangements on every extract date whose every balance line is zero.
with c as (
    select ar_id from ar group by ar_id
    having count(distinct snap_dt) = (select count(distinct snap_dt) from ar)
), l as (
    select ar_id, count(*) as lines from ar_tvr_smy group by ar_id
    having count(*) filter (where cls_bal_lcy is null or cls_bal_lcy <> 0) = 0
)
select c.ar_id, l.lines,
       (select max(ar_st) from ar where ar.ar_id = c.ar_id and ar.snap_dt = (select max(snap_dt) from ar)) as ar_st
from c join l on l.ar_id = c.ar_id
