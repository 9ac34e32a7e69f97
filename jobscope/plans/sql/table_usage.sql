SELECT table_name,
       count(DISTINCT job_id) FILTER (access = 'read') AS reading_jobs,
       count(DISTINCT job_id) FILTER (access = 'write') AS writing_jobs,
       count(DISTINCT created_by) FILTER (access = 'read' AND created_by <> '') AS reading_users,
       max(event_date) FILTER (access = 'read') AS last_read,
       max(event_date) FILTER (access = 'write') AS last_written
FROM {{views/accesses}}
GROUP BY table_name
