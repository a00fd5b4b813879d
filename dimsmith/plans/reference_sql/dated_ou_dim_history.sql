-- Dated unit dimension (code from org_code): every date a key is present
-- opens a version, which ends on the key's next present date.
with s as (select distinct ou_id, org_code as ou_code, src_stm_id, snap_dt from ou)
select ou_id, ou_code, src_stm_id, snap_dt as eff_dt,
       coalesce(lead(snap_dt) over (partition by ou_id order by snap_dt), date '9999-12-31') as end_dt
from s
