-- Latest loggable observation per job and business date.
with o as (
    select distinct * from job_obs
    where state in ('RUNNING', 'FAILED', 'ERROR', 'TIMEOUT', 'STOPPING', 'STOPPED', 'SUCCEEDED')
), r as (
    select *, row_number() over (partition by job_nm, etl_dt order by observed_at desc, obs_id desc) as n from o
)
select job_nm, etl_dt, run_id,
       (case when state = 'RUNNING' then 0 when state in ('FAILED', 'ERROR', 'TIMEOUT') then -1 else 1 end)::int as status_code,
       etl_dt as log_dt, start_time, observed_at as end_time, state, obs_id
from r where n = 1
