SELECT * FROM {{ranked_periods}} WHERE run_rank <= 5
