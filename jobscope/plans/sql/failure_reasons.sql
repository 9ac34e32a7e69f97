WITH per_job AS (
    SELECT date_trunc('week', period_start_time)::DATE AS week_start,
           coalesce(nullif(termination_code, ''), 'UNKNOWN') AS reason, job_id, count(*) AS n
    FROM {{views/outcomes}}
    WHERE failed
    GROUP BY ALL
)
SELECT week_start, reason, sum(n)::BIGINT AS failures, count(*) AS job_count,
       sum(n) / sum(sum(n)) OVER (PARTITION BY week_start) AS share, first(job_id ORDER BY n DESC, job_id) AS top_job_id
FROM per_job
GROUP BY week_start, reason
