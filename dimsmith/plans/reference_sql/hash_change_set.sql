-- Customer change set of the last date by fingerprint comparison against the
-- versions open after the previous date's load.
with d as (select max(snap_dt) as d from cst),
p as (select max(snap_dt) as p from cst where snap_dt < (select d from d)),
c as (select distinct * from cst where snap_dt = (select d from d)),
ip1 as (select distinct ip_id, ip_nm from ip where snap_dt = (select d from d)),
l as (
    select sbj_ip_id, obj_ip_id from ipx_ip_rltnp
    where ipx_ip_rltnp_tp_id = sha256('CL|IP_X_IP_TP|IP_X_OU') and eff_dt <= (select d from d) and (select d from d) < end_dt
),
o as (select distinct ou_id, ou_code from ou where snap_dt = (select d from d)),
u as (select l.sbj_ip_id as cst_id, min(o.ou_code) as code from l join o on o.ou_id = l.obj_ip_id group by 1),
src as (
    select c.cst_id, c.unq_id_in_src_stm as cst_code, p1.ip_nm as cst_nm, c.cst_tp_id as cst_tp,
           c.cst_lcs_tp_id as cst_lc_st_tp, case when p1.ip_id is not null then u.code end as prim_ou_code,
           case when regexp_full_match(c.eff_cst_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_strptime(c.eff_cst_dt, '%Y-%m-%d')::date end as eff_cst_date,
           case when regexp_full_match(c.end_cst_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_strptime(c.end_cst_dt, '%Y-%m-%d')::date end as end_cst_date
    from c left join ip1 p1 on p1.ip_id = c.cst_id left join u on u.cst_id = c.cst_id
),
fp as (
    select *, sha256(concat_ws('*', coalesce(cst_id, '$'), coalesce(cst_code, '$'), coalesce(cst_nm, '$'),
                               coalesce(cst_tp, '$'), coalesce(cst_lc_st_tp, '$'), coalesce(prim_ou_code, '$'))) as row_hash
    from src
),
cur as (
    select cst_id, sha256(concat_ws('*', coalesce(cst_id, '$'), coalesce(cst_code, '$'), coalesce(cst_nm, '$'),
                                    coalesce(cst_tp, '$'), coalesce(cst_lc_st_tp, '$'), coalesce(prim_ou_code, '$'))) as h
    from cst_dim where eff_dt <= (select p from p) and end_dt > (select p from p)
)
select f.cst_id, f.cst_code, f.cst_nm, f.cst_tp, f.cst_lc_st_tp, f.prim_ou_code, f.eff_cst_date, f.end_cst_date,
       (select d from d) as eff_dt, date '9999-12-31' as end_dt,
       case when k.cst_id is null then 'I' else 'U' end as rec_ind, f.row_hash
from fp f left join cur k on k.cst_id = f.cst_id
where k.cst_id is null or k.h <> f.row_hash
