-- Arrangements of the last date per (servicing unit, master product).
with d as (select max(snap_dt) as d from ar),
a as (select distinct ar_id from ar where snap_dt = (select d from d)),
u as (
    select distinct ar_id, ip_id as ou_id from arx_ip_rltnp
    where arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU')
      and eff_dt <= (select d from d) and (select d from d) < end_dt
),
p as (
    select distinct ar_id, pd_id from arx_pd_rltnp
    where arx_pd_rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
      and eff_dt <= (select d from d) and (select d from d) < end_dt
)
select u.ou_id, p.pd_id, count(*) as arrangements
from a left join u on u.ar_id = a.ar_id left join p on p.ar_id = a.ar_id
group by u.ou_id, p.pd_id
