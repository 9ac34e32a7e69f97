WITH asked AS (SELECT DISTINCT coalesce(hours, 24) AS hours FROM requests WHERE tool = 'failed_jobs'),
items AS (
    SELECT hours, period_start_time,
           '  Job:    ' || coalesce(nullif(name, ''), job_id) || chr(10)
           || '  State:  ' || result_state || chr(10)
           || '  At:     ' || replace(strftime(period_start_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') || chr(10)
           || '  Reason: ' || coalesce(termination_code, 'None') || chr(10) AS piece
    FROM {{failed_periods}}
    LEFT JOIN {{views/current_names}} USING (job_id)
    JOIN asked ON period_start_time >= TIMESTAMP '2024-01-31' - to_hours(hours)
)
SELECT hours, row_number() OVER (PARTITION BY hours ORDER BY period_start_time DESC, piece) AS piece_no, piece
FROM items
UNION ALL
SELECT hours, 0,
       CASE WHEN hours IN (SELECT hours FROM items) THEN 'Failed jobs in last ' || hours || ' hours:' || chr(10)
            ELSE 'No failed jobs in the last ' || hours || ' hours ✅' END
FROM asked
