-- NULL counts per extract, date and column over distinct rows.
select 'ccy' as tbl_nm, snap_dt, 'ccy_id' as col_nm, count(*) as rows_total, count(*) filter (where ccy_id is null) as null_rows from (select distinct * from ccy) group by snap_dt
union all
select 'ccy' as tbl_nm, snap_dt, 'ccy_code' as col_nm, count(*) as rows_total, count(*) filter (where ccy_code is null) as null_rows from (select distinct * from ccy) group by snap_dt
union all
select 'ccy' as tbl_nm, snap_dt, 'ccy_nm' as col_nm, count(*) as rows_total, count(*) filter (where ccy_nm is null) as null_rows from (select distinct * from ccy) group by snap_dt
union all
select 'ccy' as tbl_nm, snap_dt, 'src_stm_id' as col_nm, count(*) as rows_total, count(*) filter (where src_stm_id is null) as null_rows from (select distinct * from ccy) group by snap_dt
union all
select 'ou' as tbl_nm, snap_dt, 'ou_id' as col_nm, count(*) as rows_total, count(*) filter (where ou_id is null) as null_rows from (select distinct * from ou) group by snap_dt
union all
select 'ou' as tbl_nm, snap_dt, 'ou_code' as col_nm, count(*) as rows_total, count(*) filter (where ou_code is null) as null_rows from (select distinct * from ou) group by snap_dt
union all
select 'ou' as tbl_nm, snap_dt, 'org_code' as col_nm, count(*) as rows_total, count(*) filter (where org_code is null) as null_rows from (select distinct * from ou) group by snap_dt
union all
select 'ou' as tbl_nm, snap_dt, 'ou_nm' as col_nm, count(*) as rows_total, count(*) filter (where ou_nm is null) as null_rows from (select distinct * from ou) group by snap_dt
union all
select 'ou' as tbl_nm, snap_dt, 'src_stm_id' as col_nm, count(*) as rows_total, count(*) filter (where src_stm_id is null) as null_rows from (select distinct * from ou) group by snap_dt
union all
select 'pd' as tbl_nm, snap_dt, 'pd_id' as col_nm, count(*) as rows_total, count(*) filter (where pd_id is null) as null_rows from (select distinct * from pd) group by snap_dt
union all
select 'pd' as tbl_nm, snap_dt, 'unq_id_in_src_stm' as col_nm, count(*) as rows_total, count(*) filter (where unq_id_in_src_stm is null) as null_rows from (select distinct * from pd) group by snap_dt
union all
select 'pd' as tbl_nm, snap_dt, 'src_stm_id' as col_nm, count(*) as rows_total, count(*) filter (where src_stm_id is null) as null_rows from (select distinct * from pd) group by snap_dt
union all
select 'pd' as tbl_nm, snap_dt, 'pd_nm' as col_nm, count(*) as rows_total, count(*) filter (where pd_nm is null) as null_rows from (select distinct * from pd) group by snap_dt
union all
select 'ri' as tbl_nm, snap_dt, 'ri_id' as col_nm, count(*) as rows_total, count(*) filter (where ri_id is null) as null_rows from (select distinct * from ri) group by snap_dt
union all
select 'ri' as tbl_nm, snap_dt, 'unq_id_in_src_stm' as col_nm, count(*) as rows_total, count(*) filter (where unq_id_in_src_stm is null) as null_rows from (select distinct * from ri) group by snap_dt
union all
select 'ri' as tbl_nm, snap_dt, 'ri_tp' as col_nm, count(*) as rows_total, count(*) filter (where ri_tp is null) as null_rows from (select distinct * from ri) group by snap_dt
union all
select 'cst' as tbl_nm, snap_dt, 'cst_id' as col_nm, count(*) as rows_total, count(*) filter (where cst_id is null) as null_rows from (select distinct * from cst) group by snap_dt
union all
select 'cst' as tbl_nm, snap_dt, 'unq_id_in_src_stm' as col_nm, count(*) as rows_total, count(*) filter (where unq_id_in_src_stm is null) as null_rows from (select distinct * from cst) group by snap_dt
union all
select 'cst' as tbl_nm, snap_dt, 'cst_tp_id' as col_nm, count(*) as rows_total, count(*) filter (where cst_tp_id is null) as null_rows from (select distinct * from cst) group by snap_dt
union all
select 'cst' as tbl_nm, snap_dt, 'cst_tp' as col_nm, count(*) as rows_total, count(*) filter (where cst_tp is null) as null_rows from (select distinct * from cst) group by snap_dt
union all
select 'cst' as tbl_nm, snap_dt, 'cst_lcs_tp_id' as col_nm, count(*) as rows_total, count(*) filter (where cst_lcs_tp_id is null) as null_rows from (select distinct * from cst) group by snap_dt
union all
select 'cst' as tbl_nm, snap_dt, 'eff_cst_dt' as col_nm, count(*) as rows_total, count(*) filter (where eff_cst_dt is null) as null_rows from (select distinct * from cst) group by snap_dt
union all
select 'cst' as tbl_nm, snap_dt, 'end_cst_dt' as col_nm, count(*) as rows_total, count(*) filter (where end_cst_dt is null) as null_rows from (select distinct * from cst) group by snap_dt
union all
select 'ip' as tbl_nm, snap_dt, 'ip_id' as col_nm, count(*) as rows_total, count(*) filter (where ip_id is null) as null_rows from (select distinct * from ip) group by snap_dt
union all
select 'ip' as tbl_nm, snap_dt, 'ip_nm' as col_nm, count(*) as rows_total, count(*) filter (where ip_nm is null) as null_rows from (select distinct * from ip) group by snap_dt
union all
select 'ar' as tbl_nm, snap_dt, 'ar_id' as col_nm, count(*) as rows_total, count(*) filter (where ar_id is null) as null_rows from (select distinct * from ar) group by snap_dt
union all
select 'ar' as tbl_nm, snap_dt, 'unq_id_in_src_stm' as col_nm, count(*) as rows_total, count(*) filter (where unq_id_in_src_stm is null) as null_rows from (select distinct * from ar) group by snap_dt
union all
select 'ar' as tbl_nm, snap_dt, 'ar_tp' as col_nm, count(*) as rows_total, count(*) filter (where ar_tp is null) as null_rows from (select distinct * from ar) group by snap_dt
union all
select 'ar' as tbl_nm, snap_dt, 'ar_st' as col_nm, count(*) as rows_total, count(*) filter (where ar_st is null) as null_rows from (select distinct * from ar) group by snap_dt
