SELECT entity_metadata.job_info.job_id AS job_id, entity_metadata.job_info.job_run_id AS run_id,
       source_table_full_name, target_table_full_name, created_by, event_date, event_time
FROM table_lineage
WHERE entity_type = 'JOB' AND job_id IS NOT NULL
