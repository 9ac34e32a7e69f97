SELECT job_id, row_number() OVER by_age AS version_no, change_time AS valid_from,
       lead(change_time) OVER by_age AS valid_to,
       delete_time IS NOT NULL AS is_deleted, name, run_as_user_name, trigger_type, paused
FROM (
    SELECT * FROM jobs
    QUALIFY row_number() OVER (
        PARTITION BY job_id, change_time
        ORDER BY delete_time IS NULL, name DESC, run_as_user_name DESC, trigger_type DESC, paused DESC
    ) = 1
)
WINDOW by_age AS (PARTITION BY job_id ORDER BY change_time)
