-- One launch row per run, with the state of its earliest observation.
with o as (select distinct * from job_obs),
f as (select *, row_number() over (partition by run_id order by observed_at, obs_id) as n from o)
select job_nm, etl_dt, run_id, 0::int as status_code, etl_dt as log_dt,
  date_trunc('second', start_time)::timestamp as start_time, date_trunc('second', start_time)::timestamp as end_time, state
from f where n = 1
