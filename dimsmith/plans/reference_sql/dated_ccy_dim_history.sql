-- Dated currency dimension: every date a key is present opens a version,
-- which ends on the key's next present date.
with s as (select distinct ccy_id, ccy_code, src_stm_id, snap_dt from ccy)
select ccy_id, ccy_code, src_stm_id, snap_dt as eff_dt,
       coalesce(lead(snap_dt) over (partition by ccy_id order by snap_dt), date '9999-12-31') as end_dt
from s
