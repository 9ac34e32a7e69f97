SELECT * REPLACE (coalesce(thread_id, 'default') AS thread_id) FROM questions
