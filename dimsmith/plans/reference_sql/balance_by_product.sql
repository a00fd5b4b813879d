-- Lines and local balance per date and master product code reached that day.
with m as (
    select s.* from ar_tvr_smy s
    where exists (select 1 from ar where ar.ar_id = s.ar_id and ar.snap_dt = s.snap_dt)
), codes as (
    select distinct m.smy_id, p.unq_id_in_src_stm as pd_code
    from m
    join arx_pd_rltnp l on l.ar_id = m.ar_id and l.arx_pd_rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
     and l.eff_dt <= m.snap_dt and m.snap_dt < l.end_dt
    join pd p on p.pd_id = l.pd_id and p.snap_dt = m.snap_dt
)
select m.snap_dt, c.pd_code, count(*) as lines, sum(m.cls_bal_lcy)::decimal(38,2) as bal_lcy
from m left join codes c on c.smy_id = m.smy_id
group by m.snap_dt, c.pd_code
