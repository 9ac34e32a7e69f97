SELECT * EXCLUDE (entity_metadata),
       entity_metadata.job_info.job_id AS job_id, entity_metadata.job_info.job_run_id AS job_run_id
FROM table_lineage
