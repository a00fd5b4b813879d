-- Fact rows per report date and rows missing each key.
with fact as (
{fact}
)
select rpt_dt_dim_id, count(*) as fct_rows,
       count(*) filter (where acg_ar_dim_id is null) as no_acg,
       count(*) filter (where cst_dim_id is null) as no_cst,
       count(*) filter (where ccy_dim_id is null) as no_ccy,
       count(*) filter (where pd_dim_id is null) as no_pd,
       count(*) filter (where ou_dim_id is null) as no_ou
from fact group by rpt_dt_dim_id
