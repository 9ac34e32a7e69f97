"""Resolve the job that each request refers to and validate its arguments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from jobscope.analytics.lookups import DEFAULT_HISTORY_LENGTH, DEFAULT_LOOKBACK_HOURS
from jobscope.answering import tools
from jobscope.functions.text import blank_to_null, thread_or_default
from jobscope.operators.fuzzy import nearest_texts
from jobscope.operators.joins import lookup_join
from jobscope.operators.ordered import with_running_aggregates
from jobscope.operators.ranking import max_row_per_key
from jobscope.storage import materialize

# Validation error codes and their user-facing messages.
VALIDATION_ERRORS = {
    "unknown_tool": "this is not one of the lookups that can be answered",
    "no_job": "no job was named",
    "negative_n": "the number of runs must not be negative",
    "no_limit": "an SLA check needs a time limit in seconds",
    "unread_amount": "the number or span of time could not be read",
}


def resolve_job_names(requests: DataFrame, name_index: DataFrame) -> DataFrame:
    """Fill in `job_id` from `job_name`, adding `resolution` (how the ID was resolved) and `name_matches`.

    `name_index` is the output of `views.build_name_index`. An explicit ID takes precedence and is not validated.
    """
    name_lookup = name_index.withColumnRenamed("job_id", "named_job_id")
    resolution = (
        when(isnotnull("job_id"), "given")
        .when(isnotnull("named_job_id"), "by_name")
        .when(isnotnull("job_name"), "unknown_name")
        .otherwise("none")
    )
    resolved = lookup_join(
        _nullify_blanks(requests), name_lookup, ["job_name"]
    ).withColumns(
        {
            "job_id": coalesce("job_id", "named_job_id"),
            "resolution": resolution,
            "name_matches": when(
                isnotnull("job_name"), coalesce("name_matches", lit(0))
            ),
        }
    )
    return resolved.drop("named_job_id")


def forward_fill_thread_context(
    resolved: DataFrame, thread_state: DataFrame | None = None
) -> DataFrame:
    """Forward-fill `job_id` within each thread for follow-ups (requests with neither a job ID nor a name).

    `inherited_from` identifies the request that supplied the ID. An unmatched name neither inherits nor clears the
    context. `thread_state` is the output of `get_thread_state` for requests that precede this entire batch.
    """
    is_follow_up = col("resolution") == "none"
    mention = when(isnotnull("job_id"), struct("request_id", "job_id"))
    with_thread = resolved.withColumn("thread_id", thread_or_default())
    with_context = with_running_aggregates(
        with_thread, ["thread_id"], ["request_id"], latest={"_context": mention}
    )
    if thread_state is not None:
        prior_context = thread_state.select(
            "thread_id", struct("request_id", "job_id").alias("_remembered")
        )
        with_context = lookup_join(with_context, prior_context, ["thread_id"])
        with_context = with_context.withColumn(
            "_context", coalesce("_context", "_remembered")
        )
    return with_context.withColumns(
        {
            "job_id": when(is_follow_up, col("_context.job_id")).otherwise(
                col("job_id")
            ),
            "inherited_from": when(is_follow_up, col("_context.request_id")),
        }
    ).drop("_context", "_remembered")


def get_thread_state(requests: DataFrame) -> DataFrame:
    """Return each thread's latest request that explicitly identified a job: (thread_id, request_id, job_id)."""
    mentions = requests.filter(isnotnull("job_id") & isnull("inherited_from"))
    return max_row_per_key(mentions, ["thread_id"], "request_id", "job_id")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `fault`, the first applicable `VALIDATION_ERRORS` code or null. An unknown job is not a validation error."""
    tool = col("tool")
    is_missing_job = isnull("job_name") & (
        (tool == tools.JOB_ID) | (tool.isin(*tools.JOB_SCOPED_TOOLS) & isnull("job_id"))
    )
    error_code = (
        when(tool.isNull() | ~tool.isin(*tools.ALL_TOOLS), "unknown_tool")
        .when(is_missing_job, "no_job")
        .when((tool == tools.HISTORY) & (col("n") < 0), "negative_n")
        .when((tool == tools.SLA) & isnull("expected_seconds"), "no_limit")
    )
    return requests.withColumn("fault", error_code)


def prepare_requests(
    requests: DataFrame, name_index: DataFrame, thread_state: DataFrame | None = None
) -> DataFrame:
    """Apply defaults, resolve job names, forward-fill thread context and validate the requests."""
    return validate_requests(
        forward_fill_thread_context(
            resolve_job_names(with_defaults(requests), name_index), thread_state
        )
    )


def get_distinct_calls(requests: DataFrame, tool: str) -> DataFrame:
    """Return the distinct argument combinations for `tool`, dropping incomplete or invalid ones."""
    calls = with_defaults(_nullify_blanks(requests.filter(col("tool") == tool))).select(
        *tools.ARGUMENTS[tool]
    )
    if tool == tools.HISTORY:
        calls = calls.filter("n >= 0")
    return calls.dropna().distinct()


def get_latest_sla_limits(requests: DataFrame) -> DataFrame:
    """Return (job_id, expected_seconds) from the latest SLA check that specified each job by ID."""
    sla_checks = requests.filter(
        (col("tool") == tools.SLA)
        & (col("job_id") != "")
        & isnotnull("expected_seconds")
    )
    return sla_checks.groupBy("job_id").agg(
        max_by("expected_seconds", "request_id").alias("expected_seconds")
    )


def suggest_job_names(requests: DataFrame, name_index: DataFrame) -> DataFrame:
    """For each unmatched job name, suggest the closest current name within an edit distance of two, if any."""
    name_index = materialize(name_index.select("job_name", "job_id"))
    unmatched = (
        requests.filter(col("job_name") != "")
        .select("job_name")
        .distinct()
        .join(name_index, "job_name", "anti")
    )
    nearest = nearest_texts(unmatched, name_index.select("job_name")).toDF(
        "job_name", "distance", "suggested_name"
    )
    suggestions = lookup_join(
        nearest,
        name_index.toDF("suggested_name", "job_id"),
        ["suggested_name"],
        "inner",
    )
    return unmatched.join(suggestions, "job_name", "left").select(
        "job_name", "suggested_name", "distance", "job_id"
    )


def _nullify_blanks(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {column: blank_to_null(column) for column in ("job_id", "job_name")}
    )


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null `n` and `hours` values with the default history length and lookback window."""
    return requests.fillna(
        {"n": DEFAULT_HISTORY_LENGTH, "hours": DEFAULT_LOOKBACK_HOURS}
    )
