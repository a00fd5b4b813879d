-- Codes held by two or more entity ids on one extract date.
select 'ou' as tbl_nm, snap_dt, ou_code as code, count(distinct ou_id) as ids
from ou where ou_code is not null group by snap_dt, ou_code having count(distinct ou_id) >= 2
union all
select 'pd', snap_dt, unq_id_in_src_stm, count(distinct pd_id)
from pd where unq_id_in_src_stm is not null group by snap_dt, unq_id_in_src_stm having count(distinct pd_id) >= 2
union all
select 'cst', snap_dt, unq_id_in_src_stm, count(distinct cst_id)
from cst where unq_id_in_src_stm is not null group by snap_dt, unq_id_in_src_stm having count(distinct cst_id) >= 2
