SELECT * FROM {{ranked_periods}} JOIN {{views/asked_histories}} USING (job_id) WHERE run_rank <= n
