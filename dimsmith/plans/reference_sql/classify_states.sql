-- Status code, logged and finished flags of each distinct observation.
select distinct obs_id, state,
       (case when state = 'RUNNING' then 0
             when state in ('FAILED', 'ERROR', 'TIMEOUT') then -1
             when state in ('STOPPING', 'STOPPED', 'SUCCEEDED') then 1 end)::int as status_code,
       coalesce(state in ('RUNNING', 'FAILED', 'ERROR', 'TIMEOUT', 'STOPPING', 'STOPPED', 'SUCCEEDED'), false) as logged,
       coalesce(state in ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPING', 'STOPPED', 'SUCCEEDED'), false) as finished
from job_obs
