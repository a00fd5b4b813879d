-- Balance lines whose currency is NULL or absent from that day's currency extract.
select smy_id, snap_dt, ar_id, ccy_id, cls_bal_lcy,
       case when ccy_id is null then 'NULL' else 'UNKNOWN' end as reason
from ar_tvr_smy s
where ccy_id is null
   or not exists (select 1 from ccy c where c.ccy_id = s.ccy_id and c.snap_dt = s.snap_dt)
