-- Surrogate keys held by more than one version of a dimension.
select 'ou_dim' as dim_nm, ou_dim_id as dim_id, count(*) as versions from ou_dim group by 2 having count(*) > 1
union all select 'ccy_dim', ccy_dim_id, count(*) from ccy_dim group by 2 having count(*) > 1
union all select 'pd_dim', pd_dim_id, count(*) from pd_dim group by 2 having count(*) > 1
union all select 'rsc_dim', rsc_dim_id, count(*) from rsc_dim group by 2 having count(*) > 1
union all select 'cst_dim', cst_dim_id, count(*) from cst_dim group by 2 having count(*) > 1
union all select 'ac_ar_dim', ac_ar_dim_id, count(*) from ac_ar_dim group by 2 having count(*) > 1
