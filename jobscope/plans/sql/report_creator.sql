SELECT * FROM {{views/creator_texts}} WHERE job_id <> ''
