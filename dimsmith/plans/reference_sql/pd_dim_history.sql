-- Product dimension after loading every extract date in order (see
-- ou_dim_history.sql for the formulation).
with src as (
    select distinct pd_id, unq_id_in_src_stm as pd_code, src_stm_id, snap_dt from pd
), marked as (
    select *,
           lag(snap_dt) over w is null
           or pd_code is distinct from lag(pd_code) over w
           or src_stm_id is distinct from lag(src_stm_id) over w as starts
    from src
    window w as (partition by pd_id order by snap_dt)
), v as (
    select pd_id, pd_code, src_stm_id, snap_dt as eff_dt from marked where starts
)
select ('0x' || substr(sha256(pd_id || '*' || strftime(eff_dt, '%Y-%m-%d')), 1, 15))::bigint as pd_dim_id,
       pd_id, pd_code, src_stm_id, eff_dt,
       coalesce(lead(eff_dt) over (partition by pd_id order by eff_dt), date '9999-12-31') as end_dt
from v
