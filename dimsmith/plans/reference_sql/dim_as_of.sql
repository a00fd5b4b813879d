-- Customer versions valid on the third extract date.
with t as (select snap_dt as t from (select distinct snap_dt from ou) order by snap_dt limit 1 offset 2)
select * from cst_dim where eff_dt <= (select t from t) and (select t from t) < end_dt
