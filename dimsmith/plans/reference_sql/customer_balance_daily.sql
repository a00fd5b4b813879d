-- Per holder and date: arrangements held, their lines and total local balance.
with m as (
    select s.* from ar_tvr_smy s
    where exists (select 1 from ar where ar.ar_id = s.ar_id and ar.snap_dt = s.snap_dt)
), h as (
    select distinct m.smy_id, l.ip_id
    from m
    join arx_ip_rltnp l on l.ar_id = m.ar_id and l.arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST')
     and l.eff_dt <= m.snap_dt and m.snap_dt < l.end_dt and l.ip_id is not null
)
select h.ip_id, m.snap_dt, count(distinct m.ar_id) as arrangements, count(*) as lines,
       sum(m.cls_bal_lcy)::decimal(38,2) as bal_lcy
from m join h on h.smy_id = m.smy_id
group by h.ip_id, m.snap_dt
