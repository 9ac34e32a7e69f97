SELECT e.job_id, run_as_user_name, created_by AS acted_as,
       min(event_time) AS first_seen_at, max(event_time) AS last_seen_at
FROM {{job_events}} e
ASOF JOIN (SELECT job_id, change_time, max(run_as_user_name) AS run_as_user_name FROM jobs GROUP BY ALL) j
  ON j.job_id = e.job_id AND event_time >= change_time
WHERE created_by <> '' AND run_as_user_name <> '' AND created_by <> run_as_user_name
GROUP BY ALL
