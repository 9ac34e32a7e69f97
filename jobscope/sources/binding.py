"""Binding of the input tables to catalog names, Parquet paths or DataFrames."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from jobscope.sources.schemas import METADATA_TABLES, SCHEMAS, conform_to_schema


class Sources:
    """The input tables of a job. Each is loaded and validated once, on first access.

    A location is a DataFrame, a Parquet path (anything with a slash or a .parquet suffix) or the
    name of a catalog table::

        Sources(spark, jobs="ops.scheduler.jobs", job_run_timeline="/lake/timeline")
    """

    def __init__(self, spark: SparkSession, **locations: str | DataFrame):
        unknown_tables = sorted(set(locations) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(
                f"unknown tables {unknown_tables}; expected some of {list(SCHEMAS)}"
            )
        self.spark = spark
        self._locations = locations
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, **overrides: str | DataFrame
    ) -> Self:
        """Bind every table to `<folder>/<table>.parquet`, except those given in `overrides`."""
        return cls(
            spark,
            **{table: f"{folder}/{table}.parquet" for table in SCHEMAS} | overrides,
        )

    def reopened(self) -> Self:
        """Return a fresh instance for the same locations. A loaded Parquet table does not see files added later."""
        return type(self)(self.spark, **self._locations)

    def table(self, name: str) -> DataFrame:
        """Return a table's declared columns. Extra columns are dropped so they cannot interfere with a job."""
        df = self._checked(name)
        return df.select(
            *[column for column in SCHEMAS[name].names if column in df.columns]
        )

    def check_metadata(self) -> dict[str, DataFrame]:
        """Validate the four scheduler tables up front, to fail fast, and return them with all their columns."""
        return {name: self._checked(name) for name in METADATA_TABLES}

    @property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @property
    def timeline(self) -> DataFrame:
        return self.table("job_run_timeline")

    @property
    def tasks(self) -> DataFrame:
        return self.table("job_tasks")

    @property
    def lineage(self) -> DataFrame:
        return self.table("table_lineage")

    @property
    def questions(self) -> DataFrame:
        return self.table("questions")

    @property
    def requests(self) -> DataFrame:
        return self.table("requests")

    def _checked(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._open(name), name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        if name not in self._locations:
            raise ValueError(f"no location was given for table {name}")
        location = self._locations[name]
        if isinstance(location, DataFrame):
            return location
        if "/" in location or location.endswith(".parquet"):
            return self.spark.read.parquet(location)
        return self.spark.table(location)


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `folder`, recursively, using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
