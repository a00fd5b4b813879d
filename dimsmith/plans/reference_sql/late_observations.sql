-- Observations that arrived after a newer observation of the same run.
with o as (select distinct * from job_obs)
select a.obs_id, a.run_id, a.observed_at, a.ingested_at,
       date_diff('second', a.observed_at, a.ingested_at)::bigint as lag_s
from o a
where exists (
    select 1 from o b
    where b.run_id = a.run_id and b.observed_at > a.observed_at and b.ingested_at < a.ingested_at
)
