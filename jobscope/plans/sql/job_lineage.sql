SELECT * FROM {{lineage_edges}} ORDER BY job_id, event_date DESC
