WITH daily AS (
    SELECT job_id, period_start_time::DATE AS run_date, count(*) AS outcomes,
           count(*) FILTER (result_state = 'SUCCEEDED') AS successes, count(*) FILTER (failed) AS failures,
           sum(greatest(run_duration_seconds, 0))::BIGINT AS run_seconds
    FROM {{views/outcomes}}
    GROUP BY job_id, run_date
)
SELECT *,
       (SELECT sum(w.failures) / sum(w.outcomes)
        FROM daily w
        WHERE w.job_id = d.job_id AND w.run_date BETWEEN d.run_date - 6 AND d.run_date) AS failure_rate_7d
FROM daily d
