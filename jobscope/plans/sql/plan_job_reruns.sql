WITH RECURSIVE live AS MATERIALIZED (SELECT job_id FROM {{merge_current_jobs}}),
links AS MATERIALIZED (
    SELECT upstream_job_id AS src, downstream_job_id AS dst
    FROM {{job_dependency_edges}}
    WHERE src IN (FROM live) AND dst IN (FROM live)
),
broken AS MATERIALIZED (
    SELECT job_id
    FROM {{last_finished_runs}} JOIN live USING (job_id)
    WHERE result_state IN ('ERROR', 'FAILED', 'TIMEDOUT') AND period_start_time >= TIMESTAMP '2024-01-30'
),
affected(job_id) AS (FROM broken UNION SELECT dst FROM affected JOIN links ON src = job_id),
reach(origin, job_id) AS (
    SELECT job_id, job_id FROM affected UNION SELECT origin, dst FROM reach JOIN links ON src = job_id
),
members AS MATERIALIZED (
    SELECT there.job_id, min(there.origin) AS group_id
    FROM reach there JOIN reach back ON there.origin = back.job_id AND there.job_id = back.origin
    GROUP BY ALL
),
group_links AS MATERIALIZED (
    SELECT DISTINCT a.group_id AS src, b.group_id AS dst
    FROM links JOIN members a ON a.job_id = links.src JOIN members b ON b.job_id = links.dst
    WHERE a.group_id <> b.group_id
),
waves(group_id, wave) AS (
    SELECT DISTINCT group_id, 0 FROM members UNION SELECT dst, wave + 1 FROM waves JOIN group_links ON src = group_id
)
SELECT job_id, job_id IN (FROM broken) AS is_broken, group_id, max(wave) AS wave
FROM members JOIN waves USING (group_id)
GROUP BY job_id, group_id
