-- Each customer of the last date with its accounts, products, deposits and loans.
with day as (select max(snap_dt) as d from ar), holds as (
    select distinct l.ip_id, l.ar_id from arx_ip_rltnp l, day
    where l.arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST') and l.eff_dt <= d and d < l.end_dt and l.ip_id is not null
      and exists (select 1 from ar where ar.ar_id = l.ar_id and ar.snap_dt = d)
), line as (select ar_id, cls_bal_lcy as v from ar_tvr_smy, day where snap_dt = d)
select distinct c.cst_id, v.cst_nm, v.cst_tp, v.cst_lc_st_tp, v.prim_ou_code,
       (select count(*) from holds h where h.ip_id = c.cst_id) as accounts,
       (select count(*) from holds h where h.ip_id = c.cst_id
         and exists (select 1 from holds o where o.ar_id = h.ar_id and o.ip_id <> h.ip_id)) as joint_accounts,
       (select count(distinct p.pd_id) from holds h join arx_pd_rltnp p on p.ar_id = h.ar_id, day where h.ip_id = c.cst_id
         and p.arx_pd_rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT') and p.eff_dt <= d and d < p.end_dt) as products,
       coalesce((select sum(l.v) from holds h join line l using (ar_id) where h.ip_id = c.cst_id and l.v > 0), 0)::decimal(38,2) as deposits_lcy,
       coalesce((select sum(l.v) from holds h join line l using (ar_id) where h.ip_id = c.cst_id and l.v < 0), 0)::decimal(38,2) as loans_lcy
from cst c cross join day left join cst_dim v on v.cst_id = c.cst_id and v.eff_dt <= day.d and day.d < v.end_dt
where c.snap_dt = day.d
