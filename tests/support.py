"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobscope.sources import Sources
from jobscope.sources.schemas import SCHEMAS

NOW = datetime(2024, 1, 31)

# Stop AQE from coalescing small shuffles into one partition, so keys are spread across tasks as they are at scale.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def get_env_or_skip(variable: str) -> str:
    """Return the value of an environment variable, or skip the test if it is not set."""
    return os.environ.get(variable) or pytest.skip(f"{variable} is not set")


def get_sample_folder(scale: str) -> str:
    return os.path.join(get_env_or_skip("TEST_DATA_DIR"), scale)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a record are null."""
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def make_df(spark: SparkSession, ddl: str, values) -> DataFrame:
    """Create a DataFrame from tuples. Converting through Arrow avoids needing a Python worker for every scan."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_sources(spark: SparkSession, **records_by_table: list[dict]) -> Sources:
    """Build Sources from the given records, leaving all other tables empty."""
    return Sources(
        spark,
        **{
            name: table(spark, name, records_by_table.get(name, [])) for name in SCHEMAS
        },
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_plans(
    spark: SparkSession, plans: Mapping[str, Callable], folder: str
) -> dict[str, Future]:
    """Return a completed Arrow table future per plan. Plans run concurrently because they mostly wait on small data."""

    def run_plan(plan: Callable) -> pa.Table:
        return plan(spark, folder).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_plan, plan) for name, plan in plans.items()}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection


def assert_same_table(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that `actual` has the same columns, types and rows as the result of `query`, ignoring row order."""
    expected = pa.table(connection.sql(query))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows, expected_rows = [
        sort_rows(zip(*result.to_pydict().values())) for result in (actual, expected)
    ]
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or all(
            map(_is_close, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-12)
    return got == want


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. If `df` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
