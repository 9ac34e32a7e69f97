"""Column expressions for timestamps, strings, run states and cron schedules."""
