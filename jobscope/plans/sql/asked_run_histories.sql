SELECT * FROM {{views/history_rows}} WHERE job_id <> ''
