-- Open account versions whose arrangement is missing from the last extract.
select d.ar_id, d.ac_ar_dim_id, d.eff_dt, (select max(snap_dt) from ar where ar.ar_id = d.ar_id) as last_seen
from ac_ar_dim d
where d.end_dt = date '9999-12-31'
  and not exists (select 1 from ar where ar.ar_id = d.ar_id and ar.snap_dt = (select max(snap_dt) from ar))
