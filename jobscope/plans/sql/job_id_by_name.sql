SELECT name, job_id FROM {{views/current_names}} WHERE name IS NOT NULL
