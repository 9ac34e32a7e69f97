SELECT job_id, change_time,
       coalesce(nullif(creator_user_name, ''), nullif(run_as_user_name, ''), nullif(creator_id, ''),
           'Unknown') AS creator
FROM jobs
