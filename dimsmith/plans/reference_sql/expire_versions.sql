-- The unit dimension as loaded through the previous date, with the versions
-- touching the last date closed on it where the last date changes the key.
with d as (select max(snap_dt) as d from ou),
p as (select max(snap_dt) as p from ou where snap_dt < (select d from d)),
hist as (
    select ou_dim_id, ou_id, ou_code, src_stm_id, eff_dt,
           case when end_dt > (select p from p) then date '9999-12-31' else end_dt end as end_dt
    from ou_dim where eff_dt <= (select p from p)
),
src as (select distinct ou_id, ou_code, src_stm_id from ou where snap_dt = (select d from d)),
u as (
    select s.ou_id from src s join hist h on h.ou_id = s.ou_id and h.end_dt = date '9999-12-31'
    where s.ou_code is distinct from h.ou_code or s.src_stm_id is distinct from h.src_stm_id
)
select h.ou_dim_id, h.ou_id, h.ou_code, h.src_stm_id, h.eff_dt,
       case when u.ou_id is not null and h.eff_dt <= (select d from d) and (select d from d) <= h.end_dt
            then (select d from d) else h.end_dt end as end_dt
from hist h left join u on u.ou_id = h.ou_id
