-- Lifecycle date texts that are present but not exact yyyy-MM-dd calendar dates.
with t as (
    select cst_id, snap_dt, 'eff_cst_dt' as col_nm, eff_cst_dt as raw_txt from cst
    union all
    select cst_id, snap_dt, 'end_cst_dt', end_cst_dt from cst
)
select distinct cst_id, snap_dt, col_nm, raw_txt from t
where raw_txt is not null
  and not (regexp_full_match(raw_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           and try_strptime(raw_txt, '%Y-%m-%d') is not null)
