WITH newest AS (
    SELECT * FROM {{job_log}}
    QUALIFY row_number() OVER (
        PARTITION BY job_id
        ORDER BY change_time DESC, delete_time IS NULL, trigger_type DESC, paused DESC,
                 periodic_interval DESC, periodic_units DESC
    ) = 1
),
waiting AS (
    SELECT job_id,
           periodic_interval::BIGINT
           * CASE periodic_units WHEN 'HOURS' THEN 3600 WHEN 'DAYS' THEN 86400 WHEN 'WEEKS'
               THEN 604800 END AS interval_seconds,
           greatest(change_time, (SELECT max(period_start_time) FROM job_run_timeline t WHERE t.job_id = j.job_id))
               AS waiting_since
    FROM newest j
    WHERE delete_time IS NULL AND paused IS NOT TRUE AND trigger_type = 'PERIODIC' AND periodic_interval > 0
)
SELECT *, date_sub('second', waiting_since, TIMESTAMP '2024-01-31') // interval_seconds AS missed_intervals
FROM waiting
WHERE missed_intervals >= 1
