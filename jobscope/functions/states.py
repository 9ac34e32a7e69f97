"""Predicates and duration expressions for timeline and changelog rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit

# The result states that count as a failure. Other spellings, such as TIMED_OUT, do not.
FAILED_STATES = ("ERROR", "FAILED", "TIMEDOUT")
SUCCESS_STATE = "SUCCEEDED"


def is_failure(states: Sequence[str] = FAILED_STATES) -> Column:
    return col("result_state").isin(*states)


def is_success() -> Column:
    return col("result_state") == SUCCESS_STATE


def has_result() -> Column:
    """Check whether the row has a result state, which is set only on the final period of an attempt."""
    return col("result_state").isNotNull()


def duration_or_zero() -> Column:
    """Return the reported duration, or 0 if it is null."""
    return coalesce("run_duration_seconds", lit(0))


def non_negative_duration() -> Column:
    """Return the duration for use in totals, treating null and negative values as 0."""
    return greatest("run_duration_seconds", lit(0))


def is_within_limit(limit: Column | int) -> Column:
    """Check whether the duration is at most `limit`. The result state is ignored, so a fast failure passes."""
    return duration_or_zero() <= limit


def is_tombstone() -> Column:
    """Check whether a changelog row records a deletion."""
    return col("delete_time").isNotNull()
