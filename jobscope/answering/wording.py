"""Report templates. Callers match on these exact strings, so spaces and line breaks matter.

A header and its items are joined with newlines. `{name}` is a placeholder for the value of that column.
"""

JOB_ID = "{job_id}"
NO_JOB_WITH_NAME = "No job found with name '{job_name}'"

CREATOR = "Job {job_id} was created by: {creator}"
NO_JOB_WITH_ID = "No job found with ID '{job_id}'"

STATUS = (
    "Job {job_id} latest run:\n"
    "  Status:   {result_state}\n"
    "  Trigger:  {trigger_type}\n"
    "  Started:  {period_start_time}\n"
    "  Ended:    {period_end_time}\n"
    "  Duration: {duration_seconds}s"
)
NO_RUNS = "No runs found for job ID '{job_id}'"

HISTORY_HEADING = "Last {n} runs for job {job_id}:\n"
HISTORY_ITEM = (
    "  Run {run_rank}: {result_state} | Started: {period_start_time} | "
    "Duration: {duration_seconds}s | Termination: {termination_code}"
)
NO_HISTORY = "No run history found for job ID '{job_id}'"

FAILURES_HEADING = "Failed jobs in last {hours} hours:\n"
FAILURE_ITEM = "  Job:    {job_label}\n  State:  {result_state}\n  At:     {period_start_time}\n  Reason: {termination_code}\n"
NO_FAILURES = "No failed jobs in the last {hours} hours ✅"

SLA = (
    "SLA Check for job {job_id}:\n"
    "  Expected:  <= {expected_seconds}s\n"
    "  Actual:    {duration_seconds}s\n"
    "  Status:    {result_state}\n"
    "  SLA:       {verdict}"
)
SLA_COMPLIANT = "✅ COMPLIANT"
SLA_BREACHED = "❌ BREACHED"
NO_FINISHED_RUNS = "No completed runs found for job ID '{job_id}'"

TASKS_HEADING = "Tasks for job {job_id}:\n"
TASK_ITEM = "  Task: {task_key} | Depends on: {depends_on}"
NO_TASKS = "No tasks found for job ID '{job_id}'"

MANUAL_SCHEDULE = "Job {job_id} has no schedule (manual trigger only)"
SCHEDULE_HEADING = "Schedule for job {job_id}:\n  Trigger type: {trigger_type}\n  Paused:       {paused}"
SCHEDULE_CRON = "  Cron:         {cron}\n  Timezone:     {timezone}"
SCHEDULE_INTERVAL = "  Every: {periodic_interval} {periodic_units}"

LINEAGE_HEADING = "Table lineage for job {job_id}:\n"
LINEAGE_ITEM = (
    "  Source: {source} → Target: {target} | By: {created_by} | Date: {event_date}"
)
NO_TABLE = "N/A"
NO_LINEAGE = "No lineage found for job ID '{job_id}'"

ERROR_PREFIX = "Error: "
