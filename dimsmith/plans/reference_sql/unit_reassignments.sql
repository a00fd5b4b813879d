-- Customers whose set of primary units differs from the day before.
with l as (
    select distinct sbj_ip_id, obj_ip_id, eff_dt, end_dt from ipx_ip_rltnp
    where ipx_ip_rltnp_tp_id = sha256('CL|IP_X_IP_TP|IP_X_OU')
), span as (select min(snap_dt) as lo, max(snap_dt) as hi from cst),
days as (select unnest(generate_series(lo, hi, interval 1 day))::date as day from span),
s as (
    select l.sbj_ip_id, days.day, string_agg(distinct l.obj_ip_id, ',' order by l.obj_ip_id) as units
    from l join days on l.eff_dt <= days.day and days.day < l.end_dt
    group by 1, 2
), subj as (select distinct sbj_ip_id from s)
select subj.sbj_ip_id, days.day as chg_dt, o.units as old_units, n.units as new_units
from subj cross join days
left join s n on n.sbj_ip_id = subj.sbj_ip_id and n.day = days.day
left join s o on o.sbj_ip_id = subj.sbj_ip_id and o.day = days.day - 1
where days.day > (select lo from span) and o.units is distinct from n.units
