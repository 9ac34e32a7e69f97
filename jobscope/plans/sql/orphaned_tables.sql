WITH states AS (
    SELECT job_id, CASE WHEN delete_time IS NOT NULL THEN 'deleted' WHEN paused THEN 'paused' END AS state
    FROM jobs
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC, delete_time IS NULL, paused DESC) = 1
),
uses AS (
    SELECT *, access = 'write' AND job_id IS NOT NULL AS by_writer
    FROM {{views/accesses}} LEFT JOIN states USING (job_id)
)
SELECT table_name,
       count(DISTINCT job_id) FILTER (by_writer AND state = 'deleted') AS deleted_jobs,
       count(DISTINCT job_id) FILTER (by_writer AND state = 'paused') AS paused_jobs,
       max(event_time) FILTER (by_writer) AS last_write_at,
       max(event_time) FILTER (access = 'read') AS last_read_at
FROM uses
GROUP BY table_name
HAVING bool_and(state IS NOT NULL) FILTER (by_writer) AND last_read_at >= TIMESTAMP '2024-01-17'
