SELECT DISTINCT job_id, source_table_full_name, target_table_full_name, created_by, event_date FROM {{job_events}}
