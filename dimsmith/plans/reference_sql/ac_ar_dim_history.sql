-- Account dimension after loading every extract date in order (see
-- ou_dim_history.sql for the formulation).
with src as (
    select distinct ar_id, unq_id_in_src_stm as ac_nbr, ar_tp, ar_st, snap_dt from ar
), marked as (
    select *,
           lag(snap_dt) over w is null
           or ac_nbr is distinct from lag(ac_nbr) over w
           or ar_tp is distinct from lag(ar_tp) over w
           or ar_st is distinct from lag(ar_st) over w as starts
    from src
    window w as (partition by ar_id order by snap_dt)
), v as (
    select ar_id, ac_nbr, ar_tp, ar_st, snap_dt as eff_dt from marked where starts
)
select ('0x' || substr(sha256(ar_id || '*' || strftime(eff_dt, '%Y-%m-%d')), 1, 15))::bigint as ac_ar_dim_id,
       ar_id, ac_nbr, ar_tp, ar_st, eff_dt,
       coalesce(lead(eff_dt) over (partition by ar_id order by eff_dt), date '9999-12-31') as end_dt
from v
