-- Distinct observations and the latest observation time per job and state.
select job_nm, state, count(distinct obs_id) as observations, max(observed_at) as last_observed_at
from job_obs group by job_nm, state
