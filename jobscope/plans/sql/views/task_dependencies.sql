SELECT DISTINCT *
FROM (SELECT job_id, task_key, unnest(depends_on_keys) AS dependency FROM {{views/current_task_rows}})
WHERE dependency IS NOT NULL
