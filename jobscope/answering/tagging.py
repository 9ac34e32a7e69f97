"""Keyword rules that parse a question into a typed request."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from jobscope.answering import tools
from jobscope.functions.text import blank_to_null

# ASCII word boundaries. How `\b` treats non-ASCII letters depends on the Java version.
_START, _END = r"(?<!\w)", r"(?!\w)"


def _with_word_boundaries(pattern: str) -> str:
    return f"{_START}(?:{pattern}){_END}"


# Match only the first "jobs" per line. Later ones add no matches, and trying each would be quadratic on a pasted log.
_FIRST_JOBS_IN_LINE_PATTERN = rf"(?:\A|\n)(?>[^\n]*?{_with_word_boundaries('jobs')})"

# Rules are in priority order: a question is tagged with the first tool whose pattern matches.
KEYWORD_RULES = {
    tools.JOB_ID: _with_word_boundaries("job id (of|for)"),
    tools.SLA: _with_word_boundaries("sla"),
    tools.FAILED_JOBS: rf"{_FIRST_JOBS_IN_LINE_PATTERN}[^\n]*{_START}(fail|error)|"
    + _with_word_boundaries(r"(fail|error)\w* jobs"),
    tools.HISTORY: _with_word_boundaries("history|runs"),
    tools.CREATOR: _with_word_boundaries("created|creator|owner|owns"),
    tools.TASKS: _with_word_boundaries(r"tasks?|depend\w*"),
    tools.SCHEDULE: _with_word_boundaries(r"schedule\w*|cron|trigger"),
    tools.LINEAGE: _with_word_boundaries("lineage|tables?"),
    tools.STATUS: _with_word_boundaries("status|state|latest run"),
}

QUOTED_PATTERN = '"[^"]*"'

# Anchor matches at the first digit of a number to avoid rescanning long digit sequences.
INTEGER_PATTERN = r"(-?(?<!\d)\d++)"


def tag_questions(
    questions: DataFrame, rules: Mapping[str, str] = KEYWORD_RULES
) -> DataFrame:
    """Replace the `question` column with tool, job_id, job_name, n, hours and expected_seconds.

    Quoted text is treated as a job name and excluded from keyword and number matching. Unmatched fields are null.
    """
    question = col("question")
    normalized = col("_words")
    tagged = questions.withColumn(
        "_words", regexp_replace(lower(question), QUOTED_PATTERN, "")
    ).withColumns(
        {
            "tool": coalesce(
                *[
                    when(normalized.rlike(pattern), tool)
                    for tool, pattern in rules.items()
                ]
            ),
            "job_id": extract_first_match(
                normalized, _with_word_boundaries(r"job (\d+)")
            ),
            "job_name": _extract_job_name(question),
            "n": extract_first_match(
                normalized, _with_word_boundaries(f"last {INTEGER_PATTERN} runs?")
            ).try_cast("int"),
            "hours": extract_first_match(
                normalized, f"{INTEGER_PATTERN} hours?{_END}"
            ).try_cast("int"),
            "expected_seconds": extract_first_match(
                normalized, f"{INTEGER_PATTERN} seconds?{_END}"
            ).try_cast("long"),
        }
    )
    return tagged.drop("question", "_words")


def _extract_job_name(question: Column) -> Column:
    """Extract the first quoted string, falling back to the text after "job id of/for" on the last line."""
    last_line = substring_index(question, "\n", -1)
    unquoted_name = extract_first_match(
        last_line, rf"(?is){_START}job id (?:of|for) (.+?)\??\z"
    )
    return coalesce(extract_first_match(question, '"([^"]+)"'), unquoted_name)


def extract_first_match(text: Column, *patterns: str) -> Column:
    """Return capture group 1 of the first pattern that matches `text`, or null if none match."""
    return coalesce(
        *[blank_to_null(regexp_extract(text, pattern, 1)) for pattern in patterns]
    )
