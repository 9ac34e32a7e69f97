"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession

# Write options that force a _SUCCESS marker on completed writes, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match `pattern`."""
    path = _path(spark, pattern)
    return [
        status.getPath().toString()
        for status in _get_file_system(spark, path).globStatus(path) or []
    ]


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, whose parent must already exist."""
    path = _path(spark, source)
    if not _get_file_system(spark, path).rename(path, _path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Mark `folder` for deletion on exit. Use only for folders that this application created."""
    path = _path(spark, folder)
    _get_file_system(spark, path).deleteOnExit(path)


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _get_file_system(spark: SparkSession, path):
    return path.getFileSystem(spark._jsc.hadoopConfiguration())
