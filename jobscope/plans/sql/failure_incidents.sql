WITH entries AS (
    SELECT *, row_number() OVER in_order AS place, lead(period_start_time) OVER in_order AS next_start
    FROM (
        SELECT DISTINCT job_id, period_start_time, run_id, result_state, failed
        FROM {{views/outcomes}}
        WHERE failed OR result_state = 'SUCCEEDED'
    )
    WINDOW in_order AS (PARTITION BY job_id ORDER BY period_start_time, run_id, result_state)
),
streaks AS (SELECT *, place - row_number() OVER (PARTITION BY job_id ORDER BY place) AS streak
    FROM entries WHERE failed)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY streak) AS incident_no, count(*) AS failures,
       min(period_start_time) AS first_failure_at, max(period_start_time) AS last_failure_at,
       last(next_start ORDER BY place) AS recovered_at,
       date_sub('second', first_failure_at, recovered_at) AS recovery_seconds
FROM streaks
GROUP BY job_id, streak
