-- Fact totals per report date and the type of the customer version each row points to.
with fact as (
{fact}
)
select f.rpt_dt_dim_id, c.cst_tp, count(*) as fct_rows, sum(f.cls_bal_lcy) as bal_lcy
from fact f left join cst_dim c on c.cst_dim_id = f.cst_dim_id
group by f.rpt_dt_dim_id, c.cst_tp
