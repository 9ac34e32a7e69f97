SELECT request_id, hours, epoch(time)::BIGINT AS cutoff_seconds,
       CASE WHEN year(time) BETWEEN 1 AND 9999 THEN time END AS cutoff
FROM (
    SELECT request_id, coalesce(hours, 24) AS hours, TIMESTAMP '2024-01-31' - to_hours(coalesce(hours, 24)) AS time
    FROM requests
    WHERE tool = 'failed_jobs'
)
