-- Fingerprint of each conformed customer row per extract date.
with c as (select distinct * from cst),
p as (select distinct ip_id, ip_nm, snap_dt from ip),
l as (select sbj_ip_id, obj_ip_id, eff_dt, end_dt from ipx_ip_rltnp where ipx_ip_rltnp_tp_id = sha256('CL|IP_X_IP_TP|IP_X_OU')),
o as (select distinct ou_id, ou_code, snap_dt from ou),
u as (
    select c.cst_id, c.snap_dt, min(o.ou_code) as code
    from c join l on l.sbj_ip_id = c.cst_id and l.eff_dt <= c.snap_dt and c.snap_dt < l.end_dt
    join o on o.ou_id = l.obj_ip_id and o.snap_dt = c.snap_dt
    group by 1, 2
), src as (
    select distinct c.cst_id, c.snap_dt, c.unq_id_in_src_stm as cst_code, p.ip_nm as cst_nm, c.cst_tp_id as cst_tp,
           c.cst_lcs_tp_id as cst_lc_st_tp, case when p.ip_id is not null then u.code end as prim_ou_code
    from c left join p on p.ip_id = c.cst_id and p.snap_dt = c.snap_dt
    left join u on u.cst_id = c.cst_id and u.snap_dt = c.snap_dt
)
select cst_id, snap_dt,
       sha256(concat_ws('*', coalesce(cst_id, '$'), coalesce(cst_code, '$'), coalesce(cst_nm, '$'), coalesce(cst_tp, '$'),
                        coalesce(cst_lc_st_tp, '$'), coalesce(prim_ou_code, '$'))) as row_hash
from src
