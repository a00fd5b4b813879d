-- Tracked customer columns that differ between consecutive versions.
with v as (
    select *, lag(end_dt) over w as prev_end,
           lag(cst_code) over w as o_code, lag(cst_nm) over w as o_nm, lag(cst_tp) over w as o_tp,
           lag(cst_lc_st_tp) over w as o_st, lag(prim_ou_code) over w as o_ou
    from cst_dim window w as (partition by cst_id order by eff_dt)
), c as (
    select cst_id, eff_dt as chg_dt, 'cst_code' as col_nm, o_code as old_val, cst_code as new_val, o_code is distinct from cst_code as d, prev_end from v
    union all select cst_id, eff_dt, 'cst_nm', o_nm, cst_nm, o_nm is distinct from cst_nm, prev_end from v
    union all select cst_id, eff_dt, 'cst_tp', o_tp, cst_tp, o_tp is distinct from cst_tp, prev_end from v
    union all select cst_id, eff_dt, 'cst_lc_st_tp', o_st, cst_lc_st_tp, o_st is distinct from cst_lc_st_tp, prev_end from v
    union all select cst_id, eff_dt, 'prim_ou_code', o_ou, prim_ou_code, o_ou is distinct from prim_ou_code, prev_end from v
)
select cst_id, chg_dt, col_nm, old_val, new_val from c where d and prev_end = chg_dt
