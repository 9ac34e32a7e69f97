SELECT * REPLACE (to_json(depends_on_keys)::VARCHAR AS depends_on_keys) FROM job_tasks
