WITH marked AS (
    SELECT thread_id, asked_at,
           asked_at > lag(asked_at) OVER (PARTITION BY thread_id ORDER BY asked_at) + INTERVAL 30 MINUTES
               AS follows_pause
    FROM {{threaded_questions}}
    WHERE asked_at IS NOT NULL
)
SELECT thread_id, min(asked_at) AS first_asked_at, max(asked_at) AS last_asked_at, count(*) AS question_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY thread_id ORDER BY asked_at) AS pauses FROM marked)
GROUP BY thread_id, pauses
