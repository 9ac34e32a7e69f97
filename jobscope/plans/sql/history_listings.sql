WITH requests AS (SELECT job_id, 'job_run_history' AS tool, 5 AS n FROM job_run_timeline)
SELECT job_id, n, report AS text FROM {{views/history_texts}}
