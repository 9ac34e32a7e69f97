SELECT request_id,
       CASE WHEN regexp_matches(words, '\bjob id (of|for)\b') THEN 'job_id_by_name'
            WHEN regexp_matches(words, '\bsla\b') THEN 'job_sla'
            WHEN regexp_matches(words, '\bjobs\b.*\b(fail|error)|\b(fail|error)\w* jobs\b') THEN 'failed_jobs'
            WHEN regexp_matches(words, '\b(history|runs)\b') THEN 'job_run_history'
            WHEN regexp_matches(words, '\b(created|creator|owner|owns)\b') THEN 'job_creator'
            WHEN regexp_matches(words, '\b(tasks?|depend\w*)\b') THEN 'job_task_list'
            WHEN regexp_matches(words, '\b(schedule\w*|cron|trigger)\b') THEN 'job_schedule'
            WHEN regexp_matches(words, '\b(lineage|tables?)\b') THEN 'job_lineage'
            WHEN regexp_matches(words, '\b(status|state|latest run)\b') THEN 'job_status' END AS tool,
       nullif(regexp_extract(words, '\bjob (\d+)\b', 1), '') AS job_id,
       coalesce(
           nullif(regexp_extract(question, '"([^"]+)"', 1), ''),
           nullif(regexp_extract(question, '(?i)\bjob id (?:of|for) (.+?)\??$', 1), '')
       ) AS job_name,
       try_cast(regexp_extract(words, '\blast (-?\d+) runs?\b', 1) AS INTEGER) AS n,
       try_cast(regexp_extract(words, '(-?\d+) hours?\b', 1) AS INTEGER) AS hours,
       try_cast(regexp_extract(words, '(-?\d+) seconds?\b', 1) AS BIGINT) AS expected_seconds
FROM (SELECT *, regexp_replace(lower(question), '"[^"]*"', '', 'g') AS words FROM questions)
