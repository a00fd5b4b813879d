-- Resource dimension after loading every extract date in order (see
-- ou_dim_history.sql for the formulation).
with src as (
    select distinct ri_id as rsc_id, unq_id_in_src_stm as rsc_code, snap_dt from ri
), marked as (
    select *,
           lag(snap_dt) over w is null
           or rsc_code is distinct from lag(rsc_code) over w as starts
    from src
    window w as (partition by rsc_id order by snap_dt)
), v as (
    select rsc_id, rsc_code, snap_dt as eff_dt from marked where starts
)
select ('0x' || substr(sha256(rsc_id || '*' || strftime(eff_dt, '%Y-%m-%d')), 1, 15))::bigint as rsc_dim_id,
       rsc_id, rsc_code, eff_dt,
       coalesce(lead(eff_dt) over (partition by rsc_id order by eff_dt), date '9999-12-31') as end_dt
from v
