"""Tool names for the nine lookups, their arguments, and request status codes."""

JOB_ID = "job_id_by_name"
CREATOR = "job_creator"
STATUS = "job_status"
HISTORY = "job_run_history"
FAILED_JOBS = "failed_jobs"
SLA = "job_sla"
TASKS = "job_task_list"
SCHEDULE = "job_schedule"
LINEAGE = "job_lineage"

# The arguments that each tool accepts. Any other request arguments are ignored.
ARGUMENTS = {
    JOB_ID: ("job_name",),
    CREATOR: ("job_id",),
    STATUS: ("job_id",),
    HISTORY: ("job_id", "n"),
    FAILED_JOBS: ("hours",),
    SLA: ("job_id", "expected_seconds"),
    TASKS: ("job_id",),
    SCHEDULE: ("job_id",),
    LINEAGE: ("job_id",),
}

ALL_TOOLS = tuple(ARGUMENTS)
JOB_SCOPED_TOOLS = tuple(tool for tool in ALL_TOOLS if "job_id" in ARGUMENTS[tool])
# Tools whose reply size grows with the data.
LIST_TOOLS = (HISTORY, FAILED_JOBS, TASKS, LINEAGE)

OK = "ok"
NOT_FOUND = "not_found"
ERROR = "error"
