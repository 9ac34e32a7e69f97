"""Parse questions into tool calls using keyword rules, converting arguments to the units each tool expects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bool_or,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from jobscope.analytics.lookups import DEFAULT_HISTORY_LENGTH, DEFAULT_LOOKBACK_HOURS
from jobscope.answering import tools
from jobscope.answering.mentions import replace_mentions, with_mentions
from jobscope.answering.tagging import KEYWORD_RULES, extract_first_match
from jobscope.functions.amounts import NUMBER, UNIT_SECONDS, ceil_product, whole_hours
from jobscope.functions.text import translate

_SENTENCE_PATTERN = r"(?s).*?(?:[.?!;]\s|\n|\z)"
_UNIT_PATTERN = f"({'|'.join(UNIT_SECONDS)})"
_DURATION_PATTERN = (
    rf"(?:(?<!\w)(?:last|past) (?:{NUMBER} )?|{NUMBER} ){_UNIT_PATTERN}s?(?!\w)"
)
_RUN_COUNT_PATTERN = rf"(?<!\w)last ({NUMBER}) runs?(?!\w)"


def plan_steps(questions: DataFrame, name_index: DataFrame) -> DataFrame:
    """Return one row per planned step: (request_id, step, sentence_no, tool, n, hours, expected_seconds).

    Job names are masked so they cannot match keywords. Each rule that a sentence matches produces a step. The
    failed-jobs step comes first, since the others may refer to its result; the rest are ordered by match position.
    A sentence with a question mark but no matching rule produces a step with a null tool, as does a question
    with no other steps.

    An SLA check uses the sentence's first duration without "last" or "past", and the failed-jobs lookup uses the
    first remaining duration. Numeric arguments are rounded up and become null on overflow.
    """
    masked = replace_mentions(col("question"), col("mentions"), lambda _: lit("@"))
    sentence_array = regexp_extract_all(
        regexp_replace(lower(masked), " +", " "), lit(_SENTENCE_PATTERN), 0
    )
    sentences = with_mentions(questions, name_index).select(
        "request_id", posexplode(sentence_array).alias("index", "sentence")
    )

    sentence = col("sentence")
    tool = col("tool")
    durations = col("spans")
    has_step = (size("tools") > 0) | sentence.contains("?")
    request_window = Window.partitionBy("request_id")
    steps = (
        sentences.withColumn("tools", _match_tools(sentence))
        .withColumn("is_stepless", ~bool_or(has_step).over(request_window))
        .filter(has_step | expr("is_stepless AND index = 0"))
        .withColumn("spans", regexp_extract_all(sentence, lit(_DURATION_PATTERN), 0))
        .withColumn(
            "limit_at",
            array_position(transform(durations, lambda x: x.rlike(r"\A[-\d]")), True),
        )
        .select("*", posexplode_outer("tools").alias("place", "tool"))
    )
    limit_pos = col("limit_at").cast("int")
    sla_uses_first = array_contains("tools", tools.SLA) & (limit_pos == 1)
    duration = when(tool == tools.SLA, get(durations, limit_pos - 1)).otherwise(
        get(durations, sla_uses_first.cast("int"))
    )
    run_count = coalesce(
        extract_first_match(sentence, _RUN_COUNT_PATTERN),
        lit(str(DEFAULT_HISTORY_LENGTH)),
    )
    hours = when(isnull("span"), DEFAULT_LOOKBACK_HOURS).otherwise(
        whole_hours(_parse_duration_seconds(col("span")))
    )
    return steps.withColumn("span", duration).select(
        "request_id",
        row_number().over(request_window.orderBy("index", "place")).alias("step"),
        (col("index") + 1).alias("sentence_no"),
        tool,
        when(tool == tools.HISTORY, ceil_product(run_count, 1).try_cast("int")).alias(
            "n"
        ),
        when(tool == tools.FAILED_JOBS, hours).alias("hours"),
        when(tool == tools.SLA, _parse_duration_seconds(col("span"))).alias(
            "expected_seconds"
        ),
    )


def _match_tools(sentence: Column) -> Column:
    def build_match(tool: str, pattern: str) -> Column:
        position = regexp_instr(sentence, lit(pattern)).alias("at")
        return struct(
            lit(tool != tools.FAILED_JOBS).alias("is_later"),
            position,
            lit(tool).alias("tool"),
        )

    matches = F.filter(
        array(*[build_match(*rule) for rule in KEYWORD_RULES.items()]),
        lambda match: match["at"] > 0,
    )
    return sort_array(matches)["tool"]


def _parse_duration_seconds(duration: Column) -> Column:
    amount = coalesce(extract_first_match(duration, f"({NUMBER})"), lit("1"))
    return ceil_product(
        amount, translate(regexp_extract(duration, _UNIT_PATTERN, 1), UNIT_SECONDS)
    )
