-- Per run: the first finished observation and the seconds since the start.
with o as (select distinct * from job_obs),
f as (
    select run_id, observed_at, state,
           row_number() over (partition by run_id order by observed_at, obs_id) as n
    from o where state in ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPING', 'STOPPED', 'SUCCEEDED')
), r as (select distinct run_id, job_nm, etl_dt, start_time from o)
select r.run_id, r.job_nm, r.etl_dt, r.start_time, f.observed_at as end_time, f.state as end_state,
       date_diff('second', r.start_time, f.observed_at)::bigint as duration_s
from r left join f on f.run_id = r.run_id and f.n = 1
