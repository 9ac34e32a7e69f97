SELECT job_id, name, creator_user_name, run_as_user_name, trigger_type, paused, change_time
FROM jobs
QUALIFY delete_time IS NULL AND row_number() OVER (
    PARTITION BY job_id
    ORDER BY change_time DESC, delete_time IS NULL, name DESC, creator_user_name DESC, run_as_user_name DESC,
             trigger_type DESC, paused DESC
) = 1
