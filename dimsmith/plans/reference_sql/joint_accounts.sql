-- Arrangements of the last date with two or more distinct holders valid that day.
with d as (select max(snap_dt) as d from ar),
l as (
    select ar_id, ip_id from arx_ip_rltnp
    where arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST') and ip_id is not null
      and eff_dt <= (select d from d) and (select d from d) < end_dt
      and ar_id in (select ar_id from ar where snap_dt = (select d from d))
)
select ar_id, count(distinct ip_id) as holders, count(*) as link_rows
from l group by ar_id having count(distinct ip_id) >= 2
