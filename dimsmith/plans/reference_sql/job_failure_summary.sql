-- Per job: runs, failed, succeeded and unfinished runs, dates with retries.
with o as (select distinct * from job_obs),
runs as (
    select job_nm, run_id,
           bool_or(state in ('FAILED', 'ERROR', 'TIMEOUT')) as failed,
           bool_or(state = 'SUCCEEDED') as succeeded,
           bool_or(coalesce(state in ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPING', 'STOPPED', 'SUCCEEDED'), false)) as finished
    from o group by job_nm, run_id
), retried as (
    select job_nm, count(*) as retried_dates
    from (select job_nm, etl_dt from o group by job_nm, etl_dt having count(distinct run_id) > 1)
    group by job_nm
)
select r.job_nm, count(*) as runs,
       count(*) filter (where failed) as failed_runs,
       count(*) filter (where succeeded) as succeeded_runs,
       coalesce(max(t.retried_dates), 0) as retried_dates,
       count(*) filter (where not finished) as unfinished_runs
from runs r left join retried t on t.job_nm = r.job_nm
group by r.job_nm
