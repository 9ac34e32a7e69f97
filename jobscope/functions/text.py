"""String expressions for handling missing values and formatting answers."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    initcap,
    lit,
    nullif,
    rpad,
    when,
)
from pyspark.sql.types import BooleanType, DataType, TimestampNTZType

DEFAULT_THREAD = "default"


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def first_non_blank(*columns: Column | str, otherwise: Column | str) -> Column:
    """Return the first non-null, non-empty value in `columns`, falling back to the literal or column `otherwise`."""
    return coalesce(*map(blank_to_null, columns), lit(otherwise))


def thread_or_default(thread_id: Column | str = "thread_id") -> Column:
    """Return the thread ID, or the shared `DEFAULT_THREAD` if it is null."""
    return coalesce(thread_id, lit(DEFAULT_THREAD))


def translate(text: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up `text` in a small `mapping`, returning null if the key is missing."""
    return coalesce(*[when(text == key, value) for key, value in mapping.items()])


def format_dependencies(keys: Column | str = "depends_on_keys") -> Column:
    """Format a task's dependencies as a comma-separated list in stored order, or "none" if it has none."""
    return when(array_size(keys) > 0, array_join(keys, ", ")).otherwise("none")


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value like Python's `str`: None, True, and timestamps with either six fractional digits or none."""
    text = value.cast("string")
    if isinstance(data_type, BooleanType):
        text = initcap(text)
    elif isinstance(data_type, TimestampNTZType):
        text = when(
            text.contains("."), rpad(text, len("YYYY-MM-DD hh:mm:ss.ffffff"), "0")
        ).otherwise(text)
    return coalesce(text, lit("None"))


def render_template(template: str, df: DataFrame) -> Column:
    """Render `template`, replacing each `{name}` placeholder with the formatted value of that column in `df`."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(format_value(col(name), df.schema[name].dataType))
    return concat(*parts)
