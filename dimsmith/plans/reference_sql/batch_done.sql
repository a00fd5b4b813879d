-- Per business date: jobs, finished jobs and whether all finished.
with o as (select distinct * from job_obs),
r as (select *, row_number() over (partition by etl_dt, job_nm order by observed_at desc, obs_id desc) as n from o)
select etl_dt, count(*) as jobs,
       count(*) filter (where state in ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPING', 'STOPPED', 'SUCCEEDED')) as finished_jobs,
       count(*) = count(*) filter (where state in ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPING', 'STOPPED', 'SUCCEEDED')) as done
from r where n = 1 group by etl_dt
