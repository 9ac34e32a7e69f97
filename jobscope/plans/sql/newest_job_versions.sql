SELECT job_id, change_time, delete_time, name, creator_user_name, run_as_user_name, creator_id, trigger_type, paused
FROM jobs
QUALIFY row_number() OVER (
    PARTITION BY job_id
    ORDER BY change_time DESC, delete_time DESC, name DESC, creator_user_name DESC, run_as_user_name DESC,
             creator_id DESC, trigger_type DESC, paused DESC
) = 1
