"""Render the results of the nine lookups as text reports.

`asked` holds the distinct arguments to report on. Most reports return those columns plus `report` and
`found`. List reports grow with the data, so they are returned as numbered chunks: chunk 0 is the header, and
joining the chunks with newlines gives the full report. Task lists and run histories are also available as
single strings.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from jobscope.analytics import lookups, views
from jobscope.answering import tools, wording
from jobscope.answering.calls import ReportBuilder
from jobscope.answering.facts import Facts
from jobscope.answering.lookbacks import failures_within_reach, list_within
from jobscope.functions.states import duration_or_zero, has_result, is_within_limit
from jobscope.functions.text import render_template, first_non_blank
from jobscope.functions.times import lookback_cutoff
from jobscope.operators.joins import lookup_join
from jobscope.operators.ordered import with_row_number
from jobscope.storage import save_step


def get_report_builders(
    now: datetime, headers_only: bool = False
) -> dict[str, ReportBuilder]:
    """Map each tool to its report builder. With `headers_only`, failure and lineage reports omit their items."""
    return {
        tools.JOB_ID: job_id_report,
        tools.CREATOR: creator_report,
        tools.STATUS: status_report,
        tools.HISTORY: history_pieces,
        tools.FAILED_JOBS: partial(
            failure_heading if headers_only else failure_pieces, now=now
        ),
        tools.SLA: sla_report,
        tools.TASKS: task_pieces,
        tools.SCHEDULE: schedule_report,
        tools.LINEAGE: lineage_heading if headers_only else lineage_pieces,
    }


def job_id_report(asked: DataFrame, facts: Facts) -> DataFrame:
    """Report the job ID for each job_name."""
    return build_report(
        asked,
        facts.directory,
        render_template(wording.JOB_ID, facts.directory),
        wording.NO_JOB_WITH_NAME,
    )


def creator_report(asked: DataFrame, facts: Facts) -> DataFrame:
    """Report the creator of each job_id."""
    return build_report(
        asked,
        facts.creators,
        render_template(wording.CREATOR, facts.creators),
        wording.NO_JOB_WITH_ID,
    )


def status_report(asked: DataFrame, facts: Facts) -> DataFrame:
    """Report the latest run of each job_id."""
    return build_report(
        asked,
        facts.statuses,
        render_template(wording.STATUS, facts.statuses),
        wording.NO_RUNS,
    )


def history_report(asked: DataFrame, facts: Facts) -> DataFrame:
    """Report the last n runs for each (job_id, n)."""
    return build_report(
        asked, format_run_history(facts.history(asked)), col("text"), wording.NO_HISTORY
    )


def history_pieces(asked: DataFrame, facts: Facts) -> DataFrame:
    """Return the run history report with one chunk per run: (job_id, n, piece_no, piece, found)."""
    runs = save_step(facts.history(asked))
    items = runs.withColumns(
        {
            "piece_no": col("run_rank"),
            "piece": render_template(wording.HISTORY_ITEM, runs),
        }
    )
    return _build_list_report(asked, items, wording.HISTORY_HEADING, wording.NO_HISTORY)


def format_run_history(runs: DataFrame) -> DataFrame:
    """Aggregate `job_run_history` rows, which must include the requested `n`, into (job_id, n, text)."""
    text = _concat_ordered_lines(
        render_template(wording.HISTORY_HEADING, runs),
        render_template(wording.HISTORY_ITEM, runs),
        "run_rank",
    )
    return runs.groupBy("job_id", "n").agg(text.alias("text"))


def sla_report(asked: DataFrame, facts: Facts) -> DataFrame:
    """Report whether the latest completed run met the SLA for each (job_id, expected_seconds)."""
    sla_checks = lookup_join(asked, facts.last_finished, ["job_id"]).withColumns(
        {
            "duration_seconds": duration_or_zero(),
            "verdict": sla_status_label(col("expected_seconds")),
        }
    )
    text = when(has_result(), render_template(wording.SLA, sla_checks))
    return fill_not_found(
        sla_checks.select(*asked.columns, text.alias("report")),
        wording.NO_FINISHED_RUNS,
    )


def sla_status_label(limit: Column) -> Column:
    """Label a timeline row as compliant or breached by comparing its duration with `limit`."""
    return when(is_within_limit(limit), wording.SLA_COMPLIANT).otherwise(
        wording.SLA_BREACHED
    )


def tasks_report(asked: DataFrame, facts: Facts) -> DataFrame:
    """Report the tasks of each job_id with their direct dependencies."""
    tasks = lookup_join(facts.tasks, asked, ["job_id"], "semi")
    text = _concat_ordered_lines(
        render_template(wording.TASKS_HEADING, tasks),
        render_template(wording.TASK_ITEM, tasks),
        "task_key",
    )
    return build_report(
        asked,
        tasks.groupBy("job_id").agg(text.alias("text")),
        col("text"),
        wording.NO_TASKS,
    )


def task_pieces(asked: DataFrame, facts: Facts) -> DataFrame:
    """Return the task report with one chunk per task: (job_id, piece_no, piece, found)."""
    tasks = lookup_join(facts.tasks, asked, ["job_id"], "semi")
    items = with_row_number(tasks, ["job_id"], ["task_key"], "piece_no").withColumn(
        "piece", render_template(wording.TASK_ITEM, tasks)
    )
    return _build_list_report(asked, items, wording.TASKS_HEADING, wording.NO_TASKS)


def schedule_report(asked: DataFrame, facts: Facts) -> DataFrame:
    """Report the trigger configuration of each job_id."""
    schedules = facts.schedules
    schedule_text = concat_ws(
        "\n",
        render_template(wording.SCHEDULE_HEADING, schedules),
        when(lookups.has_cron(), render_template(wording.SCHEDULE_CRON, schedules)),
        when(
            lookups.has_interval(),
            render_template(wording.SCHEDULE_INTERVAL, schedules),
        ),
    )
    text = when(
        col("is_manual"), render_template(wording.MANUAL_SCHEDULE, schedules)
    ).otherwise(schedule_text)
    return build_report(asked, schedules, text, wording.NO_JOB_WITH_ID)


def failure_pieces(asked: DataFrame, facts: Facts, now: datetime) -> DataFrame:
    """Return the failures in each lookback window, newest first: (hours, piece_no, piece, found)."""
    failures, lookbacks = failures_within_reach(asked, facts, now)
    lines = failures.select(
        "period_start_time",
        render_template(wording.FAILURE_ITEM, failures).alias("piece"),
    )
    failure_counts, items = list_within(asked, lookbacks, lines, now)
    return union_report_chunks(
        _build_failure_headings(failure_counts, col("size") > 0), items
    )


def failure_heading(asked: DataFrame, facts: Facts, now: datetime) -> DataFrame:
    """Return the `failure_pieces` header for each lookback window, which depends only on the latest failure."""
    latest_failure_time = facts.failures.agg(F.max("period_start_time")).scalar()
    return _build_failure_headings(
        asked, latest_failure_time >= lookback_cutoff(now, col("hours"))
    )


def _build_failure_headings(lookbacks: DataFrame, has_failures: Column) -> DataFrame:
    header = when(has_failures, render_template(wording.FAILURES_HEADING, lookbacks))
    return fill_not_found(
        lookbacks.select("hours", header.alias("report")), wording.NO_FAILURES
    )


def lineage_pieces(asked: DataFrame, facts: Facts) -> DataFrame:
    """Return each job's source and target tables, newest first: (job_id, piece_no, piece, found)."""
    edges = lookup_join(facts.edges, asked, ["job_id"], "semi").withColumns(
        {
            "source": first_non_blank(
                views.SOURCE_TABLE_COLUMN, otherwise=wording.NO_TABLE
            ),
            "target": first_non_blank(
                views.TARGET_TABLE_COLUMN, otherwise=wording.NO_TABLE
            ),
        }
    )
    lines = edges.select(
        "job_id",
        "event_date",
        render_template(wording.LINEAGE_ITEM, edges).alias("piece"),
    )
    items = with_row_number(
        lines, ["job_id"], [desc("event_date"), "piece"], "piece_no"
    )
    return _build_list_report(asked, items, wording.LINEAGE_HEADING, wording.NO_LINEAGE)


def lineage_heading(asked: DataFrame, facts: Facts) -> DataFrame:
    """Return the `lineage_pieces` header for each job_id."""
    jobs_with_lineage = facts.edges.select("job_id").distinct()
    return build_report(
        asked,
        jobs_with_lineage,
        render_template(wording.LINEAGE_HEADING, jobs_with_lineage),
        wording.NO_LINEAGE,
    )


def build_report(
    asked: DataFrame, lookup_df: DataFrame, text: Column, not_found_template: str
) -> DataFrame:
    """Left join `asked` to `lookup_df` (one row per key) and render `text`, or `not_found_template` if unmatched."""
    rendered = lookup_df.select(*asked.columns, text.alias("report"))
    return fill_not_found(
        asked.join(rendered, asked.columns, "left"), not_found_template
    )


def fill_not_found(reports: DataFrame, not_found_template: str) -> DataFrame:
    """Add a `found` flag and fill null `report` values from `not_found_template`."""
    text = coalesce("report", render_template(not_found_template, reports))
    return reports.withColumns({"found": isnotnull("report"), "report": text})


def _concat_ordered_lines(header: Column, line: Column, order_by: str) -> Column:
    """Aggregate a group into newline-separated text: `header`, then each row's `line` sorted by `order_by`."""
    lines = sort_array(collect_list(struct(order_by, line.alias("line"))))
    return concat_ws("\n", header, lines["line"])


def union_report_chunks(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Union the reports in `headers`, as chunk 0, with the numbered `items` for the same arguments."""
    argument_columns = headers.drop("report", "found").columns
    item_chunks = items.select(
        *argument_columns, "piece_no", "piece", lit(True).alias("found")
    )
    return item_chunks.union(
        headers.select(*argument_columns, lit(0), "report", "found")
    )


def _build_list_report(
    asked: DataFrame, items: DataFrame, header_template: str, not_found_template: str
) -> DataFrame:
    return union_report_chunks(
        build_report(
            asked,
            items.filter("piece_no = 1"),
            render_template(header_template, items),
            not_found_template,
        ),
        items,
    )
