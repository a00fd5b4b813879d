-- Account key of each arrangement of the last date, by account number.
with d as (select max(snap_dt) as d from ar),
a as (select distinct ar_id, unq_id_in_src_stm from ar where snap_dt = (select d from d))
select a.ar_id, k.ac_ar_dim_id
from a left join ac_ar_dim k
  on k.ac_nbr = a.unq_id_in_src_stm and k.eff_dt <= (select d from d) and (select d from d) < k.end_dt
