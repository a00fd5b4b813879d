-- New, vanished and changed customers between consecutive extract dates.
with c as (select distinct * from cst),
d as (select snap_dt, lag(snap_dt) over (order by snap_dt) as prev_dt from (select distinct snap_dt from cst)),
cur as (select c.* from c join d on d.snap_dt = c.snap_dt where d.prev_dt is not null),
prev as (select c.* exclude (snap_dt), d.snap_dt from c join d on d.prev_dt = c.snap_dt)
select coalesce(cur.snap_dt, prev.snap_dt) as snap_dt, coalesce(cur.cst_id, prev.cst_id) as cst_id,
       case when prev.cst_id is null then 'NEW' when cur.cst_id is null then 'GONE' else 'CHANGED' end as chg_tp
from cur full join prev on cur.cst_id = prev.cst_id and cur.snap_dt = prev.snap_dt
where prev.cst_id is null or cur.cst_id is null
   or cur.unq_id_in_src_stm is distinct from prev.unq_id_in_src_stm
   or cur.cst_tp_id is distinct from prev.cst_tp_id
   or cur.cst_tp is distinct from prev.cst_tp
   or cur.cst_lcs_tp_id is distinct from prev.cst_lcs_tp_id
   or cur.eff_cst_dt is distinct from prev.eff_cst_dt
   or cur.end_cst_dt is distinct from prev.end_cst_dt
