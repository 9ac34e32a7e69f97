WITH pieces AS (
    SELECT job_id, run_id, hour_start, greatest(period_start_time, hour_start) AS started,
           least(period_end_time, hour_start + INTERVAL 1 HOUR) AS ended
    FROM (
        SELECT *, unnest(range(date_trunc('hour', period_start_time), period_end_time, INTERVAL 1 HOUR)) AS hour_start
        FROM job_run_timeline
        WHERE period_end_time > period_start_time
    )
),
stretches AS (
    SELECT hour_start, moment, lead(moment) OVER (PARTITION BY hour_start ORDER BY moment) AS next_moment
    FROM (SELECT hour_start, started AS moment FROM pieces UNION SELECT hour_start, ended FROM pieces)
),
levels AS (
    SELECT s.hour_start, moment, date_sub('microsecond', moment, next_moment) AS micros,
           count(DISTINCT (job_id, run_id)) AS active
    FROM stretches s JOIN pieces p ON p.hour_start = s.hour_start AND started <= moment AND moment < ended
    GROUP BY ALL
)
SELECT hour_start, active_runs, sum(micros * active) / 1e6 AS busy_seconds, max(active) AS peak_runs
FROM levels
JOIN (SELECT hour_start, count(DISTINCT (job_id, run_id)) AS active_runs FROM pieces GROUP BY hour_start)
    USING (hour_start)
GROUP BY hour_start, active_runs
