SELECT * FROM {{answer_questions}}
