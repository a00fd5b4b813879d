-- Organisation unit dimension after loading every extract date in order,
-- stated without a daily loop: a key gets a new version on its first date and
-- on every date where a tracked value differs from the key's previous present
-- date; a version ends where the next one starts.
with src as (
    select distinct ou_id, ou_code, src_stm_id, snap_dt from ou
), marked as (
    select *,
           lag(snap_dt) over w is null
           or ou_code is distinct from lag(ou_code) over w
           or src_stm_id is distinct from lag(src_stm_id) over w as starts
    from src
    window w as (partition by ou_id order by snap_dt)
), v as (
    select ou_id, ou_code, src_stm_id, snap_dt as eff_dt from marked where starts
)
select ('0x' || substr(sha256(ou_id || '*' || strftime(eff_dt, '%Y-%m-%d')), 1, 15))::bigint as ou_dim_id,
       ou_id, ou_code, src_stm_id, eff_dt,
       coalesce(lead(eff_dt) over (partition by ou_id order by eff_dt), date '9999-12-31') as end_dt
from v
