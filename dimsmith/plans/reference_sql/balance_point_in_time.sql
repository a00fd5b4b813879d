-- Every balance line with the account version valid on its own date.
select s.smy_id, s.snap_dt, s.ar_id, d.ac_ar_dim_id, d.ar_st
from ar_tvr_smy s
left join ac_ar_dim d on d.ar_id = s.ar_id and d.eff_dt <= s.snap_dt and s.snap_dt < d.end_dt
