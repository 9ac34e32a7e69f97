WITH periods AS (
    SELECT *, period_start_time = max(period_start_time) OVER (PARTITION BY job_id, run_id) AS is_last,
           max(if(result_state = 'SUCCEEDED', run_duration_seconds, NULL)) OVER (PARTITION BY job_id) AS longest_success
    FROM job_run_timeline
)
SELECT job_id, run_id, min(period_start_time) AS started_at,
       greatest(max(period_start_time), max(period_end_time)) AS last_seen_at,
       date_sub('second', started_at, last_seen_at) AS elapsed_seconds,
       greatest(date_sub('second', last_seen_at, TIMESTAMP '2024-01-31'), 0) AS silent_seconds,
       elapsed_seconds > max(longest_success) AS is_overlong
FROM periods
GROUP BY job_id, run_id
HAVING count(result_state) FILTER (is_last) = 0
