SELECT 'job_id_by_name' AS tool, job_name AS subject, 0::BIGINT AS amount, report FROM {{report_job_id}}
UNION ALL SELECT 'job_creator', job_id, 0, report FROM {{views/creator_texts}}
UNION ALL SELECT 'job_status', job_id, 0, report FROM {{views/status_texts}}
UNION ALL SELECT 'job_run_history', job_id, n, report FROM {{views/history_texts}}
UNION ALL SELECT 'failed_jobs', '', hours, piece FROM {{report_failed_jobs}} WHERE piece_no = 0
UNION ALL SELECT 'job_sla', job_id, expected_seconds, report FROM {{views/sla_texts}}
UNION ALL SELECT 'job_task_list', job_id, 0, report FROM {{views/task_texts}}
UNION ALL SELECT 'job_schedule', job_id, 0, report FROM {{views/schedule_texts}}
UNION ALL SELECT 'job_lineage', job_id, 0, piece FROM {{views/lineage_texts}} WHERE piece_no = 0
