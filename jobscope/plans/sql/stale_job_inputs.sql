WITH accesses AS {{views/accesses}},
last_reads AS (
    SELECT job_id, table_name, max(event_time) AS last_read_at
    FROM accesses
    WHERE access = 'read' AND job_id IS NOT NULL
    GROUP BY ALL
)
SELECT r.job_id, r.table_name, last_read_at, max(event_time) AS last_write_at,
       date_sub('hour', last_write_at, last_read_at) AS age_hours
FROM last_reads r JOIN accesses w ON w.table_name = r.table_name AND access = 'write' AND event_time <= last_read_at
GROUP BY r.job_id, r.table_name, last_read_at
HAVING last_write_at + INTERVAL 168 HOURS < last_read_at
