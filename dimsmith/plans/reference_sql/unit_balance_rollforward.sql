-- Opening and closing balance of each unit from one day to the next, and why they differ.
with held as (
    select s.ar_id, s.snap_dt, coalesce(sum(cls_bal_lcy), 0) as bal,
           (select min(ip_id) from arx_ip_rltnp l where l.ar_id = s.ar_id and l.eff_dt <= s.snap_dt and s.snap_dt < l.end_dt
             and l.arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU')) as u
    from ar_tvr_smy s where exists (select 1 from ar where ar.ar_id = s.ar_id and ar.snap_dt = s.snap_dt)
    group by s.ar_id, s.snap_dt
), days as (select distinct snap_dt as d from ar where snap_dt > (select min(snap_dt) from ar)
), per_unit as (
    select d, u from days join held on snap_dt = d or snap_dt = d - 1 group by d, u
)
select d as snap_dt, x.u as ou_id,
       coalesce((select sum(p.bal) from held p where p.snap_dt = d - 1 and p.u is not distinct from x.u), 0)::decimal(38,2) as opening,
       coalesce((select sum(n.bal) from held n where n.snap_dt = d and n.u is not distinct from x.u
                 and not exists (select 1 from held p where p.snap_dt = d - 1 and p.ar_id = n.ar_id)), 0)::decimal(38,2) as added,
       coalesce((select -sum(p.bal) from held p where p.snap_dt = d - 1 and p.u is not distinct from x.u
                 and not exists (select 1 from held n where n.snap_dt = d and n.ar_id = p.ar_id)), 0)::decimal(38,2) as gone,
       coalesce((select sum(p.bal) from held p join held n on n.ar_id = p.ar_id and n.snap_dt = d where p.snap_dt = d - 1
                 and n.u is not distinct from x.u and p.u is distinct from x.u), 0)::decimal(38,2) as moved_in,
       coalesce((select -sum(p.bal) from held p join held n on n.ar_id = p.ar_id and n.snap_dt = d where p.snap_dt = d - 1
                 and p.u is not distinct from x.u and n.u is distinct from x.u), 0)::decimal(38,2) as moved_out,
       coalesce((select sum(n.bal - p.bal) from held p join held n on n.ar_id = p.ar_id and n.snap_dt = d where p.snap_dt = d - 1
                 and n.u is not distinct from x.u), 0)::decimal(38,2) as movement,
       coalesce((select sum(n.bal) from held n where n.snap_dt = d and n.u is not distinct from x.u), 0)::decimal(38,2) as closing
from per_unit x
