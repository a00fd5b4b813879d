-- Per business date, the first observation time when every job was finished,
-- by testing every candidate time against each job's latest state by then.
with o as (select distinct * from job_obs),
jobs as (select etl_dt, count(distinct job_nm) as jobs from o group by etl_dt),
ticks as (select distinct etl_dt, observed_at as t from o),
latest as (
    select k.etl_dt, k.t, x.job_nm, x.state,
           row_number() over (partition by k.etl_dt, k.t, x.job_nm order by x.observed_at desc, x.obs_id desc) as n
    from ticks k join o x on x.etl_dt = k.etl_dt and x.observed_at <= k.t
), fin as (
    select etl_dt, t, count(*) filter (where state in ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPING', 'STOPPED', 'SUCCEEDED')) as f
    from latest where n = 1 group by etl_dt, t
)
select j.etl_dt, j.jobs, min(fin.t) filter (where fin.f = j.jobs) as done_at
from jobs j left join fin on fin.etl_dt = j.etl_dt
group by j.etl_dt, j.jobs
