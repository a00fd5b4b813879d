-- Version counts of every dimension after all extract dates.
with last as (select max(snap_dt) as d from ou)
select 'ou_dim' as dim_nm, count(*) as versions, count(*) filter (where end_dt = date '9999-12-31') as open_versions,
       count(distinct ou_id) as keys, count(*) filter (where end_dt = (select d from last)) as closed_on_last from ou_dim
union all
select 'ccy_dim', count(*), count(*) filter (where end_dt = date '9999-12-31'), count(distinct ccy_id),
       count(*) filter (where end_dt = (select d from last)) from ccy_dim
union all
select 'pd_dim', count(*), count(*) filter (where end_dt = date '9999-12-31'), count(distinct pd_id),
       count(*) filter (where end_dt = (select d from last)) from pd_dim
union all
select 'rsc_dim', count(*), count(*) filter (where end_dt = date '9999-12-31'), count(distinct rsc_id),
       count(*) filter (where end_dt = (select d from last)) from rsc_dim
union all
select 'cst_dim', count(*), count(*) filter (where end_dt = date '9999-12-31'), count(distinct cst_id),
       count(*) filter (where end_dt = (select d from last)) from cst_dim
union all
select 'ac_ar_dim', count(*), count(*) filter (where end_dt = date '9999-12-31'), count(distinct ar_id),
       count(*) filter (where end_dt = (select d from last)) from ac_ar_dim
