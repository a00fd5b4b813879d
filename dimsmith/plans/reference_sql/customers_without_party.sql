-- Customers with no party row on the same extract date.
select distinct cst_id, snap_dt, unq_id_in_src_stm as cst_code
from cst c
where not exists (select 1 from ip where ip.ip_id = c.cst_id and ip.snap_dt = c.snap_dt)
