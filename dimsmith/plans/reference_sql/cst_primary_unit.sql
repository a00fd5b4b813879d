-- Each customer's primary-unit links on the extract date before the last.
with d as (select max(snap_dt) as d from ou where snap_dt < (select max(snap_dt) from ou)),
c as (select distinct cst_id from cst where snap_dt = (select d from d)),
l as (
    select sbj_ip_id, obj_ip_id from ipx_ip_rltnp
    where ipx_ip_rltnp_tp_id = sha256('CL|IP_X_IP_TP|IP_X_OU')
      and eff_dt <= (select d from d) and (select d from d) < end_dt
),
o as (select distinct ou_id, ou_code from ou where snap_dt = (select d from d))
select c.cst_id, l.obj_ip_id as ou_id, o.ou_code
from c left join l on l.sbj_ip_id = c.cst_id left join o on o.ou_id = l.obj_ip_id
