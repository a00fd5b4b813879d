-- Overlapping row pairs per relationship subject and type, by pairing rows.
with t as (
    select 'ipx_ip_rltnp' as tbl_nm, sbj_ip_id as subject_id, ipx_ip_rltnp_tp_id as type_id, eff_dt, end_dt from ipx_ip_rltnp
    union all select 'arx_pd_rltnp', ar_id, arx_pd_rltnp_tp_id, eff_dt, end_dt from arx_pd_rltnp
    union all select 'arx_ip_rltnp', ar_id, arx_ip_rltnp_tp_id, eff_dt, end_dt from arx_ip_rltnp
), r as (
    select *, row_number() over () as rid,
           coalesce(end_dt, date '9999-12-31' + 1) as e from t
), p as (
    select a.tbl_nm, a.subject_id, a.type_id, count(*) as overlap_pairs
    from r a join r b
      on a.tbl_nm = b.tbl_nm and a.subject_id = b.subject_id and a.type_id = b.type_id and a.rid < b.rid
     and a.eff_dt < a.e and b.eff_dt < b.e and a.eff_dt < b.e and b.eff_dt < a.e
    group by 1, 2, 3
)
select p.tbl_nm, p.subject_id, p.type_id,
       (select count(*) from t where t.tbl_nm = p.tbl_nm and t.subject_id = p.subject_id and t.type_id = p.type_id) as link_rows,
       p.overlap_pairs
from p
