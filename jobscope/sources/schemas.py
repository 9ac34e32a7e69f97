"""Input table schemas and schema validation."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from jobscope.functions.times import to_utc_ntz

_STRING = StringType()
_TIMESTAMP = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS = {
    "jobs": _struct(
        job_id=_STRING,
        name=_STRING,
        creator_user_name=_STRING,
        run_as_user_name=_STRING,
        creator_id=_STRING,
        change_time=_TIMESTAMP,
        delete_time=_TIMESTAMP,
        trigger_type=_STRING,
        paused=BooleanType(),
        trigger=_struct(
            schedule=_struct(quartz_cron_expression=_STRING, timezone_id=_STRING),
            periodic=_struct(interval=_INT, units=_STRING),
        ),
    ),
    "job_run_timeline": _struct(
        job_id=_STRING,
        run_id=_STRING,
        result_state=_STRING,
        trigger_type=_STRING,
        period_start_time=_TIMESTAMP,
        period_end_time=_TIMESTAMP,
        run_duration_seconds=_LONG,
        termination_code=_STRING,
    ),
    "job_tasks": _struct(
        job_id=_STRING,
        task_key=_STRING,
        depends_on_keys=ArrayType(_STRING),
        change_time=_TIMESTAMP,
        delete_time=_TIMESTAMP,
    ),
    "table_lineage": _struct(
        entity_type=_STRING,
        entity_metadata=_struct(job_info=_struct(job_id=_STRING, job_run_id=_STRING)),
        source_table_full_name=_STRING,
        target_table_full_name=_STRING,
        created_by=_STRING,
        event_date=DateType(),
        event_time=_TIMESTAMP,
    ),
    "questions": _struct(
        request_id=_LONG, thread_id=_STRING, question=_STRING, asked_at=_TIMESTAMP
    ),
    "compound_questions": _struct(
        request_id=_LONG, thread_id=_STRING, question=_STRING, asked_at=_TIMESTAMP
    ),
    "question_labels": _struct(request_id=_LONG, tool=_STRING),
    "requests": _struct(
        request_id=_LONG,
        thread_id=_STRING,
        tool=_STRING,
        job_id=_STRING,
        job_name=_STRING,
        n=_INT,
        hours=_INT,
        expected_seconds=_LONG,
    ),
    "endpoint_calls": _struct(call_id=_LONG, received_at=_TIMESTAMP, body=_STRING),
    "transcript": _struct(thread_id=_STRING, turn=_LONG, role=_STRING, content=_STRING),
}

METADATA_TABLES = ("jobs", "job_run_timeline", "job_tasks", "table_lineage")

# Columns that a table may omit; missing ones are filled with nulls.
_OPTIONAL_COLUMNS = {
    "questions": {"thread_id", "asked_at"},
    "compound_questions": {"thread_id", "asked_at"},
    "requests": {"thread_id"},
}

# Columns that the lookups do not require. An analysis that needs a missing one fails with an error naming it.
_ANALYSIS_COLUMNS = {("event_time",), ("entity_metadata", "job_info", "job_run_id")}

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), _INT, _LONG]


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def iter_leaf_columns(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and data type of every non-struct column, recursing into structs."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            for path, data_type in iter_leaf_columns(field.dataType):
                yield (field.name, *path), data_type
        else:
            yield (field.name,), field.dataType


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate `df` against the declared schema of `table`, raising `SchemaError` on the first mismatch.

    Extra columns pass through. Time-zone-aware timestamps are converted to TIMESTAMP_NTZ in UTC and narrow
    integers are widened, so that downstream code sees consistent types.
    """
    actual_types = dict(iter_leaf_columns(df.schema))
    conformed_columns = {}
    for path, expected in iter_leaf_columns(SCHEMAS[table]):
        name = ".".join(path)
        actual = actual_types.get(path)
        if actual == expected or (actual is None and path in _ANALYSIS_COLUMNS):
            continue
        if actual is None and name in _OPTIONAL_COLUMNS.get(table, ()):
            conformed_columns[name] = lit(None).cast(expected)
        elif actual is None:
            raise SchemaError(f"{table}: column {name} is missing")
        elif (actual, expected) == (TimestampType(), _TIMESTAMP):
            conformed_columns[name] = to_utc_ntz(
                col(name), df.sparkSession.conf.get("spark.sql.session.timeZone")
            )
        elif len(path) == 1 and _is_narrower_integer(actual, expected):
            conformed_columns[name] = col(name).cast(expected)
        else:
            raise SchemaError(
                f"{table}: column {name} is {actual.simpleString()}, expected {expected.simpleString()}"
            )
    return df.withColumns(conformed_columns) if conformed_columns else df


def _is_narrower_integer(actual: DataType, expected: DataType) -> bool:
    return (
        expected in _INTEGERS_BY_WIDTH
        and actual in _INTEGERS_BY_WIDTH[: _INTEGERS_BY_WIDTH.index(expected)]
    )
