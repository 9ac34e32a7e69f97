"""Parse Quartz-style cron expressions into columns of allowed values.

An expression has six or seven fields, separated by single spaces. A field is a wildcard (`*` or `?`) or a
comma-separated list of values, ascending ranges `a-b` and steps `a/n` or `*/n`. Weekdays may be given by name,
and the day may be `L`, the last day of the month. Any other syntax is treated as invalid.
"""

from functools import cache, reduce
from operator import and_
from typing import NamedTuple
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_size,
    array_union,
    coalesce,
    concat,
    dayofmonth,
    dayofweek,
    element_at,
    find_in_set,
    get,
    last_day,
    lit,
    month,
    sequence,
    split,
    struct,
    when,
    year,
)


class _CronField(NamedTuple):
    name: str
    least: int
    greatest: int
    value_names: tuple[str, ...] = ()


_CRON_FIELDS = (
    _CronField("second", 0, 59),
    _CronField("minute", 0, 59),
    _CronField("hour", 0, 23),
    _CronField("day", 1, 31),
    _CronField("month", 1, 12),
    _CronField("weekday", 1, 7, ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")),
    _CronField("year", 1970, 2099),
)

# IANA aliases that Java does not support, mapped to their canonical time zones.
TIMEZONE_ALIASES = {"ROC": "Asia/Taipei"}

# Sentinel for `L` in the array of allowed days.
_LAST_DAY = -1


def parse_cron(expression: Column) -> Column:
    """Parse a cron expression into a struct with an array of allowed values per field. Invalid fields are null."""
    tokens = split(expression, " ")
    tokens = when(array_size(tokens).isin(6, 7), array_append(tokens, "*"))
    return struct(
        *[
            _parse_field(get(tokens, i), field).alias(field.name)
            for i, field in enumerate(_CRON_FIELDS)
        ]
    )


def is_valid_schedule(schedule: Column) -> Column:
    """Check whether every field of a parsed schedule is valid."""
    return reduce(and_, [schedule[field.name].isNotNull() for field in _CRON_FIELDS])


def matches_date(schedule: Column, date: Column) -> Column:
    """Check whether the day, month, weekday and year of a parsed schedule all match `date`."""
    matches_last_day = array_contains(schedule["day"], _LAST_DAY) & (
        date == last_day(date)
    )
    return (
        (array_contains(schedule["day"], dayofmonth(date)) | matches_last_day)
        & array_contains(schedule["month"], month(date))
        & array_contains(schedule["weekday"], dayofweek(date))
        & array_contains(schedule["year"], year(date))
    )


def is_valid_timezone(timezone: Column) -> Column:
    """Check whether `timezone` is an IANA name that Spark supports. Offsets and abbreviations like PST are rejected."""
    is_iana = array_contains(split(lit(_get_iana_timezones()), " "), timezone)
    is_convertible = (
        concat(lit("2000-01-01 00:00:00 "), timezone).try_cast("timestamp").isNotNull()
    )
    return is_convertible & is_iana


@cache
def _get_iana_timezones() -> str:
    """Return the IANA names as one space-separated string, which needs one JVM call instead of hundreds."""
    return " ".join(sorted(available_timezones()))


def _parse_field(token: Column, field: _CronField) -> Column:
    # array_union propagates nulls, so one invalid item invalidates the whole list.
    listed_values = aggregate(
        split(token, ","),
        array().cast("array<int>"),
        lambda acc, item: array_union(acc, _parse_field_item(item, field)),
    )
    special_values = when(
        token.isin("*", "?"), sequence(lit(field.least), lit(field.greatest))
    )
    if field.name == "day":
        special_values = special_values.when(token == "L", array(lit(_LAST_DAY)))
    return special_values.otherwise(listed_values)


def _parse_field_item(item: Column, field: _CronField) -> Column:
    value_pattern = "(" + "|".join(["[0-9]+", *field.value_names]) + ")"
    is_well_formed = item.rlike(
        rf"\A({value_pattern}(-{value_pattern})?|(\*|{value_pattern})/[0-9]+)\z"
    )
    parts = split(item, "[-/]")
    left = element_at(parts, 1)
    right = element_at(parts, -1)
    is_step = item.contains("/")
    start = when(left == "*", field.least).otherwise(_parse_field_value(left, field))
    end = when(is_step, field.greatest).otherwise(_parse_field_value(right, field))
    step = when(is_step, right.try_cast("int")).otherwise(1)
    is_in_range = (
        (start >= field.least) & (start <= end) & (end <= field.greatest) & (step > 0)
    )
    return when(is_well_formed & is_in_range, sequence(start, end, step))


def _parse_field_value(value: Column, field: _CronField) -> Column:
    number = value.try_cast("int")
    if not field.value_names:
        return number
    return coalesce(number, find_in_set(value, lit(",".join(field.value_names))))
