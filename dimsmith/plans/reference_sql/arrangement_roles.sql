-- Customer and unit links of each arrangement of the last date valid that day.
with d as (select max(snap_dt) as d from ar),
a as (select distinct ar_id from ar where snap_dt = (select d from d)),
l as (
    select ar_id,
           case when arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST') then 'AR_X_CST' else 'AR_X_OU' end as role,
           ip_id
    from arx_ip_rltnp
    where arx_ip_rltnp_tp_id in (sha256('CL|AR_X_IP_TP|AR_X_CST'), sha256('CL|AR_X_IP_TP|AR_X_OU'))
      and eff_dt <= (select d from d) and (select d from d) < end_dt
)
select a.ar_id, l.role, l.ip_id from a left join l on l.ar_id = a.ar_id
