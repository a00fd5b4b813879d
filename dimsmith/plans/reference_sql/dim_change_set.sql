-- Product change set of the last date against the versions open after the
-- previous date's load.
with d as (select max(snap_dt) as d from pd),
p as (select max(snap_dt) as p from pd where snap_dt < (select d from d)),
cur as (select * from pd_dim where eff_dt <= (select p from p) and end_dt > (select p from p)),
src as (select distinct pd_id, unq_id_in_src_stm as pd_code, src_stm_id from pd where snap_dt = (select d from d))
select s.pd_id, s.pd_code, s.src_stm_id, (select d from d) as eff_dt, date '9999-12-31' as end_dt,
       case when c.pd_id is null then 'I' else 'U' end as rec_ind
from src s left join cur c on c.pd_id = s.pd_id
where c.pd_id is null or s.pd_code is distinct from c.pd_code or s.src_stm_id is distinct from c.src_stm_id
