-- Rows read, distinct rows kept, repeats and keys per extract and date.
with t as (
    select 'ou' as tbl_nm, snap_dt, count(*) as raw_rows, (select count(*) from (select distinct * from ou x where x.snap_dt = o.snap_dt)) as kept_rows,
           count(distinct ou_id) as keys from ou o group by snap_dt
    union all
    select 'ccy', snap_dt, count(*), (select count(*) from (select distinct * from ccy x where x.snap_dt = o.snap_dt)), count(distinct ccy_id) from ccy o group by snap_dt
    union all
    select 'pd', snap_dt, count(*), (select count(*) from (select distinct * from pd x where x.snap_dt = o.snap_dt)), count(distinct pd_id) from pd o group by snap_dt
    union all
    select 'ri', snap_dt, count(*), (select count(*) from (select distinct * from ri x where x.snap_dt = o.snap_dt)), count(distinct ri_id) from ri o group by snap_dt
    union all
    select 'cst', snap_dt, count(*), (select count(*) from (select distinct * from cst x where x.snap_dt = o.snap_dt)), count(distinct cst_id) from cst o group by snap_dt
    union all
    select 'ip', snap_dt, count(*), (select count(*) from (select distinct * from ip x where x.snap_dt = o.snap_dt)), count(distinct ip_id) from ip o group by snap_dt
    union all
    select 'ar', snap_dt, count(*), (select count(*) from (select distinct * from ar x where x.snap_dt = o.snap_dt)), count(distinct ar_id) from ar o group by snap_dt
)
select tbl_nm, snap_dt, raw_rows, kept_rows, raw_rows - kept_rows as dup_rows, keys from t
