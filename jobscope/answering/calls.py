"""Deduplicate lookup calls across requests so that each distinct call is executed once."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from jobscope.answering import tools
from jobscope.answering.facts import Facts
from jobscope.operators.fan_out import fan_out
from jobscope.operators.joins import lookup_join
from jobscope.session import run_concurrently
from jobscope.storage import materialize, save_step

# Renders each distinct set of arguments to a lookup as text: either a single `report` or numbered chunks.
ReportBuilder = Callable[[DataFrame, Facts], DataFrame]

_ALL_ARGUMENTS = sorted(
    {argument for arguments in tools.ARGUMENTS.values() for argument in arguments}
)


def with_call(requests: DataFrame) -> DataFrame:
    """Add a `call` struct with the tool and only the arguments it accepts, and save the result.

    `call` is null for invalid requests. A job-scoped request with an unmatched job name is rewritten as a job id
    lookup, which reports that the name was not found.
    """
    is_unmatched = col("tool").isin(*tools.JOB_SCOPED_TOOLS) & (
        col("resolution") == "unknown_name"
    )
    tool = when(is_unmatched, tools.JOB_ID).otherwise(col("tool"))

    def null_if_unused(argument: str) -> Column:
        accepting_tools = [
            name for name, arguments in tools.ARGUMENTS.items() if argument in arguments
        ]
        return when(tool.isin(accepting_tools), col(argument)).alias(argument)

    call = struct(tool.alias("tool"), *map(null_if_unused, _ALL_ARGUMENTS))
    return save_step(requests.withColumn("call", when(isnull("fault"), call)))


def build_reply_chunks(
    requests: DataFrame, report_builders: Mapping[str, ReportBuilder], facts: Facts
) -> DataFrame:
    """Return the (call, piece_no, piece, found) reply chunks for each distinct call. Lookups run concurrently."""
    distinct_calls = save_step(
        requests.filter(isnotnull("call")).select("call.*").distinct()
    )
    facts = facts.for_calls(distinct_calls)

    def build_tool_chunks(tool: str) -> DataFrame:
        arguments = tools.ARGUMENTS[tool]
        reports = report_builders[tool](
            distinct_calls.filter(col("tool") == tool).select(*arguments), facts
        )
        if "report" in reports.columns:
            reports = reports.withColumns({"piece_no": lit(0), "piece": col("report")})
        call = struct(
            lit(tool),
            *[name if name in arguments else lit(None) for name in _ALL_ARGUMENTS]
        )
        columns = (
            call.cast(distinct_calls.schema).alias("call"),
            col("piece_no").cast("long"),
            "piece",
            "found",
        )
        return materialize(reports.select(*columns))

    tool_chunks = run_concurrently(
        requests.sparkSession,
        *[partial(build_tool_chunks, tool) for tool in report_builders]
    )
    return reduce(DataFrame.union, tool_chunks)


def with_first_chunk(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join each request to the first chunk of its reply as `piece`, and add the request's `status`."""
    status = (
        when(isnotnull("fault"), tools.ERROR)
        .when(col("found"), tools.OK)
        .otherwise(tools.NOT_FOUND)
    )
    first_chunks = chunks.filter("piece_no = 0").select("call", "piece", "found")
    return (
        lookup_join(requests, first_chunks, ["call"])
        .withColumn("status", status)
        .drop("found")
    )


def append_remaining_chunks(
    replies: DataFrame, chunks: DataFrame, join_key: str = "call"
) -> DataFrame:
    """Return each row of `replies` as `piece_no` 0, plus a copy for each remaining chunk with the same `join_key`.

    Many requests can share one very long reply, so the join is split into blocks to handle the skew.
    """
    remaining_chunks = chunks.filter("piece_no > 0").select(
        join_key, "piece_no", "piece"
    )
    remaining_rows = fan_out(
        replies.filter(isnotnull(join_key)).drop("piece"),
        remaining_chunks,
        join_key,
        "piece",
    )
    return (
        replies.withColumn("piece_no", lit(0))
        .unionByName(remaining_rows)
        .drop(join_key)
    )
