-- Dated unit versions merged into one row per stretch of equal values.
with v as (
    select *, coalesce(lead(snap_dt) over (partition by ou_id order by snap_dt), date '9999-12-31') as end_dt
    from (select distinct ou_id, org_code as ou_code, src_stm_id, snap_dt from ou)
), m as (
    select *, case when lag(end_dt) over w = snap_dt and lag(ou_code) over w is not distinct from ou_code
                        and lag(src_stm_id) over w is not distinct from src_stm_id then 0 else 1 end as s
    from v window w as (partition by ou_id order by snap_dt)
), r as (select *, sum(s) over (partition by ou_id order by snap_dt rows unbounded preceding) as run from m)
select ou_id, any_value(ou_code) as ou_code, any_value(src_stm_id) as src_stm_id, min(snap_dt) as eff_dt,
       arg_max(end_dt, snap_dt) as end_dt
from r group by ou_id, run
