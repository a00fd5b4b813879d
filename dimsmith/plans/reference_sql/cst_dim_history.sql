-- Customer dimension after loading every extract date in order. The daily
-- source joins each customer to its party row and to the smallest code of the
-- units its primary-unit links reach that day; versions then follow the rule
-- of ou_dim_history.sql, with the two lifecycle dates carried from the row
-- that opened the version.
with c as (
    select distinct * from cst
), p as (
    select distinct ip_id, ip_nm, snap_dt from ip
), l as (
    select sbj_ip_id, obj_ip_id, eff_dt, end_dt from ipx_ip_rltnp
    where ipx_ip_rltnp_tp_id = sha256('CL|IP_X_IP_TP|IP_X_OU')
), o as (
    select distinct ou_id, ou_code, snap_dt from ou
), u as (
    select c.cst_id, c.snap_dt, min(o.ou_code) as code
    from c
    join l on l.sbj_ip_id = c.cst_id and l.eff_dt <= c.snap_dt and c.snap_dt < l.end_dt
    join o on o.ou_id = l.obj_ip_id and o.snap_dt = c.snap_dt
    group by 1, 2
), src as (
    select c.cst_id, c.unq_id_in_src_stm as cst_code, p.ip_nm as cst_nm, c.cst_tp_id as cst_tp,
           c.cst_lcs_tp_id as cst_lc_st_tp,
           case when p.ip_id is not null then u.code end as prim_ou_code,
           case when regexp_full_match(c.eff_cst_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_strptime(c.eff_cst_dt, '%Y-%m-%d')::date end as eff_cst_date,
           case when regexp_full_match(c.end_cst_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_strptime(c.end_cst_dt, '%Y-%m-%d')::date end as end_cst_date,
           c.snap_dt
    from c
    left join p on p.ip_id = c.cst_id and p.snap_dt = c.snap_dt
    left join u on u.cst_id = c.cst_id and u.snap_dt = c.snap_dt
), marked as (
    select *,
           lag(snap_dt) over w is null
           or cst_code is distinct from lag(cst_code) over w
           or cst_nm is distinct from lag(cst_nm) over w
           or cst_tp is distinct from lag(cst_tp) over w
           or cst_lc_st_tp is distinct from lag(cst_lc_st_tp) over w
           or prim_ou_code is distinct from lag(prim_ou_code) over w as starts
    from src
    window w as (partition by cst_id order by snap_dt)
), v as (
    select * exclude (starts, snap_dt), snap_dt as eff_dt from marked where starts
)
select ('0x' || substr(sha256(cst_id || '*' || strftime(eff_dt, '%Y-%m-%d')), 1, 15))::bigint as cst_dim_id,
       cst_id, cst_code, cst_nm, cst_tp, cst_lc_st_tp, prim_ou_code, eff_cst_date, end_cst_date, eff_dt,
       coalesce(lead(eff_dt) over (partition by cst_id order by eff_dt), date '9999-12-31') as end_dt
from v
