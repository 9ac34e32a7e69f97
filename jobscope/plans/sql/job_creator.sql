SELECT job_id,
       coalesce(nullif(creator_user_name, ''), nullif(run_as_user_name, ''), nullif(creator_id, ''),
           'Unknown') AS creator
FROM jobs
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY change_time DESC, creator_user_name DESC, run_as_user_name DESC, creator_id DESC
) = 1
