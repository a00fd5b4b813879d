-- Largest share of one arrangement and of one customer in the balance lines and the fact rows of each date.
with fact as (
{fact}
), h as (
    select distinct s.smy_id, s.snap_dt, l.ip_id from ar_tvr_smy s join arx_ip_rltnp l on l.ar_id = s.ar_id and l.ip_id is not null
     and l.arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST') and l.eff_dt <= s.snap_dt and s.snap_dt < l.end_dt
), t as (select snap_dt, count(*) as n, (year(snap_dt) * 10000 + month(snap_dt) * 100 + day(snap_dt))::int as k from ar_tvr_smy group by snap_dt)
select k as rpt_dt_dim_id, n as lines, (select count(*) from fact where rpt_dt_dim_id = k) as fct_rows,
       (select max(c) from (select count(*) as c from ar_tvr_smy s where s.snap_dt = t.snap_dt group by ar_id)) / n as ar_line_share,
       coalesce((select max(c) from (select count(*) as c from h where h.snap_dt = t.snap_dt group by ip_id)), 0) / n as cst_line_share,
       coalesce((select max(c) from (select count(*) as c from fact where rpt_dt_dim_id = k and acg_ar_dim_id is not null group by acg_ar_dim_id)), 0)
           / (select nullif(count(*), 0) from fact where rpt_dt_dim_id = k) as ar_row_share,
       coalesce((select max(c) from (select count(*) as c from fact where rpt_dt_dim_id = k and cst_dim_id is not null group by cst_dim_id)), 0)
           / (select nullif(count(*), 0) from fact where rpt_dt_dim_id = k) as cst_row_share
from t
