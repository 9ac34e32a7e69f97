WITH newest AS (
    SELECT * FROM jobs
    QUALIFY row_number() OVER (
        PARTITION BY job_id
        ORDER BY change_time DESC, delete_time IS NULL, name DESC,
                 creator_user_name DESC, run_as_user_name DESC, creator_id DESC
    ) = 1
),
uses AS {{views/footprints}}
SELECT j.job_id, name, delete_time IS NOT NULL AS is_deleted,
       coalesce(nullif(creator_user_name, ''), nullif(run_as_user_name, ''), nullif(creator_id, ''),
           'Unknown') AS creator,
       period_start_time AS last_start, result_state AS last_state,
       (SELECT count(DISTINCT task_key) FROM job_tasks t WHERE t.job_id = j.job_id AND t.delete_time IS NULL)
           AS task_count,
       (SELECT count(*) FROM uses u WHERE u.job_id = j.job_id AND access = 'read') AS tables_read,
       (SELECT count(*) FROM uses u WHERE u.job_id = j.job_id AND access = 'write') AS tables_written
FROM newest j LEFT JOIN {{job_status}} USING (job_id)
