SELECT * EXCLUDE (delete_time) FROM {{job_log}} WHERE delete_time IS NULL
