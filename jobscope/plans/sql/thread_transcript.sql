WITH exchanges AS MATERIALIZED (
    SELECT request_id, a.thread_id, question, answer FROM {{answer_questions}} a JOIN questions USING (request_id)
),
messages AS (
    SELECT thread_id, 'user' AS role, question AS content, request_id FROM exchanges
    UNION ALL
    SELECT thread_id, 'assistant', answer, request_id FROM exchanges
)
SELECT DISTINCT thread_id, turn, role, content, NULL::BIGINT AS request_id FROM transcript
UNION ALL
SELECT thread_id,
       coalesce(last_turn, -1) + row_number() OVER (PARTITION BY thread_id ORDER BY request_id, role DESC),
       role, content, request_id
FROM messages LEFT JOIN (SELECT thread_id, max(turn) AS last_turn FROM transcript GROUP BY thread_id) USING (thread_id)
