-- Lifecycle state changes of customers present on consecutive extract dates.
with c as (select distinct cst_id, cst_lcs_tp_id, snap_dt from cst),
d as (select snap_dt, lag(snap_dt) over (order by snap_dt) as prev_dt from (select distinct snap_dt from cst))
select d.snap_dt, p.cst_lcs_tp_id as from_state, n.cst_lcs_tp_id as to_state, count(distinct n.cst_id) as customers
from d
join c n on n.snap_dt = d.snap_dt
join c p on p.snap_dt = d.prev_dt and p.cst_id = n.cst_id
where p.cst_lcs_tp_id is distinct from n.cst_lcs_tp_id
group by 1, 2, 3
