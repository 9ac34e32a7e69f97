WITH limits AS (
    SELECT job_id, last(expected_seconds ORDER BY request_id) AS expected_seconds
    FROM requests
    WHERE tool = 'job_sla' AND job_id <> '' AND requests.expected_seconds IS NOT NULL
    GROUP BY job_id
),
checked AS (
    SELECT *, if(run_id IS NULL, NULL, coalesce(run_duration_seconds, 0)::HUGEINT - expected_seconds) AS overrun
    FROM limits LEFT JOIN {{views/outcomes}} USING (job_id)
)
SELECT job_id, expected_seconds, count(run_id) AS outcomes, count(*) FILTER (overrun > 0) AS breaches,
       (outcomes - breaches) / nullif(outcomes, 0) AS attainment,
       (max(overrun) FILTER (overrun > 0))::BIGINT AS worst_overrun_seconds,
       max(period_start_time) FILTER (overrun > 0) AS last_breach_at
FROM checked
GROUP BY job_id, expected_seconds
