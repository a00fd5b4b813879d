-- The customer dimension as loaded through the date before the last (a
-- rerun of that date changes nothing).
with p as (select max(snap_dt) as p from cst where snap_dt < (select max(snap_dt) from cst))
select cst_dim_id, cst_id, cst_code, cst_nm, cst_tp, cst_lc_st_tp, prim_ou_code, eff_cst_date, end_cst_date, eff_dt,
       case when end_dt > (select p from p) then date '9999-12-31' else end_dt end as end_dt
from cst_dim where eff_dt <= (select p from p)
