-- Balances and loans of groups of parties connected by guarantees.
with recursive day as (select max(snap_dt) as d from ar), pairs as (
    select sbj_ip_id as a, obj_ip_id as b from ipx_ip_rltnp, day
    where ipx_ip_rltnp_tp_id = sha256('CL|IP_X_IP_TP|IP_X_GUARANTOR') and eff_dt <= d and d < end_dt
      and obj_ip_id is not null and sbj_ip_id <> obj_ip_id
), both_ways as (select a, b from pairs union select b, a from pairs
), reach(a, b) as (select a, b from both_ways union select r.a, e.b from reach r join both_ways e on e.a = r.b
), member as (select a as ip_id, least(a, min(b)) as grp from reach group by a
), account as (
    select distinct m.grp, l.ar_id from member m
    join arx_ip_rltnp l on l.ip_id = m.ip_id and l.arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST'), day
    where l.eff_dt <= d and d < l.end_dt and exists (select 1 from ar where ar.ar_id = l.ar_id and ar.snap_dt = d)
), line as (select grp, cls_bal_lcy as v from account join ar_tvr_smy using (ar_id), day where snap_dt = d)
select grp as group_id, (select count(*) from member m where m.grp = g.grp) as parties,
       (select count(*) from account a where a.grp = g.grp) as arrangements,
       coalesce((select sum(v) from line l where l.grp = g.grp), 0)::decimal(38,2) as bal_lcy,
       coalesce((select sum(v) from line l where l.grp = g.grp and v < 0), 0)::decimal(38,2) as loans_lcy
from (select distinct grp from member) g
