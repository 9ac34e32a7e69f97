WITH spans AS (
    SELECT job_id, run_id, min(period_start_time) AS started, max(period_end_time) AS ended
    FROM job_run_timeline
    GROUP BY job_id, run_id
    HAVING ended > started
),
met AS (
    SELECT a.job_id, a.run_id, a.started, count(*) - 1 AS others, count(*) FILTER (b.started <= a.started) AS active
    FROM spans a JOIN spans b ON a.job_id = b.job_id AND a.started < b.ended AND b.started < a.ended
    GROUP BY ALL
)
SELECT job_id, count(*) AS run_count, count(*) FILTER (met.others > 0) AS overlap_count, max(active) AS peak_runs,
       first(started ORDER BY active DESC, started) AS peak_at
FROM met
GROUP BY job_id
HAVING overlap_count > 0
