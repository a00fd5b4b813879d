-- Open product versions after the last load.
select * from pd_dim where end_dt = date '9999-12-31' and eff_dt <= (select max(snap_dt) from pd)
