-- Each observed change of state of a run, numbered in observation order.
with o as (select distinct * from job_obs),
l as (
    select *, lag(state) over w as prev, row_number() over w as n
    from o window w as (partition by run_id order by observed_at, obs_id)
), c as (select * from l where n = 1 or state is distinct from prev)
select run_id, (row_number() over (partition by run_id order by observed_at, obs_id))::int as seq, obs_id, state, observed_at
from c
