-- Fact totals per report date, unit key and currency key.
with fact as (
{fact}
)
select rpt_dt_dim_id, ou_dim_id, ccy_dim_id, count(*) as fct_rows,
       sum(cls_bal_lcy) as bal_lcy, sum(cls_bal_fcy) as bal_fcy
from fact group by rpt_dt_dim_id, ou_dim_id, ccy_dim_id
