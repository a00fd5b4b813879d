-- Balance lines with no arrangement row on the same date.
select smy_id, ar_id, ccy_id, cls_bal_lcy, snap_dt
from ar_tvr_smy s
where not exists (select 1 from ar where ar.ar_id = s.ar_id and ar.snap_dt = s.snap_dt)
