-- Balance fact rows of every report date, one row per customer-unit
-- pairing: each balance line whose arrangement is in that day's extract, with
-- every key looked up as of the line's own date. Reads the dimension tables
-- ac_ar_dim, pd_dim, cst_dim, ou_dim and ccy_dim.
select acg.ac_ar_dim_id as acg_ar_dim_id,
       cd.cst_dim_id,
       cc.ccy_dim_id,
       pdd.pd_dim_id,
       od.ou_dim_id,
       trunc(s.cls_bal_fcy)::bigint as cls_bal_fcy,
       trunc(s.cls_bal_lcy)::bigint as cls_bal_lcy,
       (year(s.snap_dt) * 10000 + month(s.snap_dt) * 100 + day(s.snap_dt))::int as rpt_dt_dim_id
from ar_tvr_smy s
join (select distinct ar_id, unq_id_in_src_stm, snap_dt from ar) a
  on a.ar_id = s.ar_id and a.snap_dt = s.snap_dt
left join ac_ar_dim acg
  on acg.ac_nbr = a.unq_id_in_src_stm and acg.eff_dt <= s.snap_dt and s.snap_dt < acg.end_dt
left join arx_pd_rltnp lp
  on lp.ar_id = a.ar_id and lp.arx_pd_rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
 and lp.eff_dt <= s.snap_dt and s.snap_dt < lp.end_dt
left join (select distinct pd_id, unq_id_in_src_stm, snap_dt from pd) p
  on p.pd_id = lp.pd_id and p.snap_dt = s.snap_dt
left join pd_dim pdd
  on pdd.pd_code = p.unq_id_in_src_stm and pdd.eff_dt <= s.snap_dt and s.snap_dt < pdd.end_dt
left join arx_ip_rltnp lc
  on lc.ar_id = a.ar_id and lc.arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST')
 and lc.eff_dt <= s.snap_dt and s.snap_dt < lc.end_dt
left join (select distinct cst_id, unq_id_in_src_stm, snap_dt from cst) c
  on c.cst_id = lc.ip_id and c.snap_dt = s.snap_dt
left join cst_dim cd
  on cd.cst_code = c.unq_id_in_src_stm and cd.eff_dt <= s.snap_dt and s.snap_dt < cd.end_dt
left join arx_ip_rltnp lo
  on lo.ar_id = a.ar_id and lo.arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU')
 and lo.eff_dt <= s.snap_dt and s.snap_dt < lo.end_dt
left join (select distinct ou_id, ou_code, snap_dt from ou) o
  on o.ou_id = lo.ip_id and o.snap_dt = s.snap_dt
left join ou_dim od
  on od.ou_code = o.ou_code and od.eff_dt <= s.snap_dt and s.snap_dt < od.end_dt
left join ccy_dim cc
  on cc.ccy_id = s.ccy_id and cc.eff_dt <= s.snap_dt and s.snap_dt < cc.end_dt
