-- Runs whose latest observation is RUNNING more than two hours before the newest one.
with o as (select distinct * from job_obs),
t as (select max(observed_at) as t from o),
r as (select *, row_number() over (partition by run_id order by observed_at desc, obs_id desc) as n from o)
select run_id, job_nm, etl_dt, observed_at as last_seen,
       date_diff('second', observed_at, (select t from t))::bigint as silent_s
from r where n = 1 and state = 'RUNNING' and observed_at < (select t from t) - interval 2 hour
