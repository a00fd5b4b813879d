-- Control totals per report date: summary lines and truncated local balance
-- of lines with an arrangement, against the fact's rows and balance.
with fact as (
{fact}
), s as (
    select (year(snap_dt) * 10000 + month(snap_dt) * 100 + day(snap_dt))::int as rpt_dt_dim_id,
           count(*) as smy_lines,
           count(*) filter (where m) as matched_lines,
           sum(case when m then trunc(cls_bal_lcy)::bigint end) as smy_lcy
    from (select l.*, exists (select 1 from ar where ar.ar_id = l.ar_id and ar.snap_dt = l.snap_dt) as m
          from ar_tvr_smy l)
    group by 1
), f as (
    select rpt_dt_dim_id, count(*) as fct_rows, sum(cls_bal_lcy) as fct_lcy from fact group by 1
)
select s.rpt_dt_dim_id, s.smy_lines, s.matched_lines, s.smy_lcy, coalesce(f.fct_rows, 0) as fct_rows, f.fct_lcy,
       coalesce(f.fct_rows, 0) - s.matched_lines as extra_rows
from s left join f on f.rpt_dt_dim_id = s.rpt_dt_dim_id
