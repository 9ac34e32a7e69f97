SELECT *,
       CASE WHEN len(depends_on_keys) > 0 THEN coalesce(list_aggregate(depends_on_keys, 'string_agg', ', '), '')
            ELSE 'none' END AS depends_on
FROM job_tasks
