WITH requests AS (SELECT * FROM {{tag_questions}} JOIN (SELECT request_id, thread_id FROM questions) USING (request_id))
SELECT * FROM {{answer_requests}}
