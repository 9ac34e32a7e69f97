WITH edits AS (
    SELECT DISTINCT job_id, change_time
    FROM jobs
    QUALIFY delete_time IS NULL AND change_time > min(change_time) OVER (PARTITION BY job_id)
)
SELECT e.job_id, change_time,
       count(*) FILTER (period_start_time < change_time) AS outcomes_before,
       count(*) FILTER (period_start_time < change_time AND failed) AS failures_before,
       count(*) FILTER (period_start_time >= change_time) AS outcomes_after,
       count(*) FILTER (period_start_time >= change_time AND failed) AS failures_after,
       failures_after / nullif(outcomes_after, 0) - failures_before / nullif(outcomes_before, 0) AS rate_change
FROM edits e
LEFT JOIN {{views/outcomes}} o
  ON o.job_id = e.job_id
 AND period_start_time >= change_time - INTERVAL 72 HOURS AND period_start_time < change_time + INTERVAL 72 HOURS
GROUP BY e.job_id, change_time
