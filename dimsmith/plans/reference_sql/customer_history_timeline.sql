-- Per customer: versions, first and last version start, changes, open.
select cst_id, count(*) as versions, min(eff_dt) as first_eff_dt, max(eff_dt) as last_eff_dt,
       count(*) - 1 as changes, bool_or(end_dt = date '9999-12-31') as is_open
from cst_dim group by cst_id
