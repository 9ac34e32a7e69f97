"""Expose the nine lookups as SQL table functions::

    SELECT * FROM job_run_history('7', n => 10)
    SELECT * FROM failed_jobs(hours => 6)

Each function filters a view of the lookup over all jobs. Spark constant-folds the arguments, so job id and
lookback filters are pushed down to the scan. As with any table, row order is undefined without an ORDER BY.
"""

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, row_number, xxhash64

from jobscope.analytics import lookups, views
from jobscope.functions.states import duration_or_zero, is_failure
from jobscope.operators.partitioning import get_shuffle_partitions
from jobscope.sources import Sources

_JOB_PARAMETER = "job_id STRING DEFAULT NULL"


class _TableFunction(NamedTuple):
    """Definition of a SQL table function.

    In `columns`, `condition` and `subject`, `v` is the alias of the view over `rows`, and `{f}` qualifies the
    function's parameters. `query` is the function body, where `{rows}` expands to a SELECT of `columns` filtered
    by `subject` and `condition`.
    """

    comment: str
    rows: DataFrame
    parameters: tuple[str, ...] = (_JOB_PARAMETER,)
    columns: str = "v.*"
    condition: str = "true"
    subject: str = "{f}.job_id IS NULL OR v.job_id = {f}.job_id"
    query: str = "{rows}"


def register_lookups(sources: Sources) -> list[str]:
    """Register the lookups as temporary functions in the session and return their names."""
    functions = _build_table_functions(sources)
    for name, function in functions.items():
        view_name = f"jobscope_{name}"
        function.rows.createOrReplaceTempView(view_name)
        select_sql = f"SELECT {function.columns} FROM {view_name} v WHERE ({function.subject}) AND {function.condition}"
        body = function.query.replace("{rows}", select_sql)
        sources.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({', '.join(function.parameters)}) "
            f"RETURNS TABLE COMMENT '{function.comment}' RETURN {body.format(f=name)}"
        )
    return list(functions)


def _build_history_function(timeline: DataFrame) -> _TableFunction:
    """Build `job_run_history`, pre-ranking by (job_id, salt) so that no task sorts a skewed job's whole timeline."""
    salt = pmod(
        xxhash64(*lookups.HISTORY_ORDER), lit(4 * get_shuffle_partitions(timeline))
    )
    salted_rank = row_number().over(
        Window.partitionBy("job_id", salt).orderBy(*lookups.history_sort_order())
    )
    order_by = ", ".join(f"{column} DESC" for column in lookups.HISTORY_ORDER)
    limit = "if({f}.n < 0, raise_error('n must not be negative'), {f}.n)"
    return _TableFunction(
        "The last n runs of a job",
        timeline.withColumns(
            {"share_rank": salted_rank, "duration_seconds": duration_or_zero()}
        ),
        parameters=(_JOB_PARAMETER, f"n INT DEFAULT {lookups.DEFAULT_HISTORY_LENGTH}"),
        condition=f"v.share_rank <= {limit}",
        query="SELECT job_id, bigint(place) AS run_rank, run_id, result_state, trigger_type, period_start_time, "
        "duration_seconds, termination_code "
        f"FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {order_by}) AS place FROM ({{rows}})) "
        f"WHERE place <= {limit}",
    )


def _build_table_functions(sources: Sources) -> dict[str, _TableFunction]:
    jobs, timeline = sources.jobs, sources.timeline
    return {
        "job_id_by_name": _TableFunction(
            "The ids of the jobs that now bear a name",
            lookups.job_id_by_name(jobs),
            parameters=("job_name STRING DEFAULT NULL",),
            subject="{f}.job_name IS NULL OR v.name = {f}.job_name",
        ),
        "job_creator": _TableFunction("Who made a job", lookups.job_creator(jobs)),
        "job_status": _TableFunction(
            "The latest run of a job", lookups.job_status(timeline)
        ),
        "job_run_history": _build_history_function(timeline),
        "failed_jobs": _TableFunction(
            "The failures of the last hours",
            lookups.build_failure_log(timeline.filter(is_failure()), jobs),
            parameters=(
                f"hours INT DEFAULT {lookups.DEFAULT_LOOKBACK_HOURS}",
                "as_of TIMESTAMP_NTZ DEFAULT NULL",
                _JOB_PARAMETER,
            ),
            condition="v.period_start_time >= "
            "coalesce({f}.as_of, convert_timezone('UTC', localtimestamp())) - make_dt_interval(0, {f}.hours)",
        ),
        "job_sla": _TableFunction(
            "Whether the latest finished run of a job kept a time limit",
            lookups.job_sla(timeline, expected_seconds=0).drop(
                "expected_seconds", "compliant"
            ),
            parameters=(_JOB_PARAMETER, "expected_seconds BIGINT DEFAULT NULL"),
            columns="v.*, {f}.expected_seconds AS expected_seconds, "
            "v.duration_seconds <= {f}.expected_seconds AS compliant",
            condition="if({f}.expected_seconds IS NULL, raise_error('expected_seconds is required'), true)",
        ),
        "job_task_list": _TableFunction(
            "The tasks of a job", lookups.job_task_list(sources.tasks)
        ),
        "job_schedule": _TableFunction(
            "How a job is triggered", lookups.job_schedule(jobs)
        ),
        "job_lineage": _TableFunction(
            "The tables a job reads and writes",
            lookups.build_lineage_edges(sources.lineage),
        ),
    }


def count_lookup_rows(
    sources: Sources, now: datetime, expected_seconds: int
) -> DataFrame:
    """Register the functions and count the rows each returns, for all jobs and for the job with the most periods."""
    period_counts = (
        sources.timeline.groupBy("job_id")
        .count()
        .join(views.get_current_names(sources.jobs), "job_id", "left")
    )
    job_id, job_name = period_counts.orderBy(desc("count"), "job_id").select(
        "job_id", "name"
    ).first() or (None, None)
    params = {
        "job_id": job_id,
        "job_name": job_name,
        "now": now.isoformat(),
        "seconds": expected_seconds,
    }
    extra_args = {
        "failed_jobs": ["as_of => CAST(:now AS TIMESTAMP_NTZ)"],
        "job_sla": ["expected_seconds => :seconds"],
    }

    def count_rows(name: str) -> DataFrame:
        job_param = "job_name" if name == "job_id_by_name" else "job_id"
        base_args = extra_args.get(name, [])
        query = f"SELECT count(*) AS all_rows, 0 AS one_job_rows FROM {name}({', '.join(base_args)})"
        if params[job_param] is not None:
            query += f" UNION ALL SELECT 0, count(*) FROM {name}({', '.join([f'{job_param} => :{job_param}', *base_args])})"
        return sources.spark.sql(query, args=params).withColumn(
            "function_name", lit(name)
        )

    row_counts = reduce(DataFrame.union, map(count_rows, register_lookups(sources)))
    return row_counts.groupBy("function_name").agg(
        *[F.sum(column).alias(column) for column in ("all_rows", "one_job_rows")]
    )
