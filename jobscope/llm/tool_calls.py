"""Link, order and validate tool calls in chat logs and serialize them as canonical JSON. No Python runs on executors.

`messages` has the columns conv_id, turn, role, text, tool_calls and tool_call_id. `tool_calls` is an array of
(id, name, arguments as JSON text), and a message with the role `tool` is the result of the call `tool_call_id`.
An argument `{"$ref": id}` references the result of another call, which must therefore come first.
`tools` has the columns name and parameters, a JSON Schema.

Invalid messages are never dropped. Validation errors are listed in `problems` so the caller can decide what to
train on.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_sort,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lit,
    parse_json,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from jobscope.llm.json_schema import parse_json_strict, find_schema_violations
from jobscope.operators.joins import lookup_join
from jobscope.operators.ordered import with_row_number
from jobscope.operators.ranking import max_row_per_key
from jobscope.storage import save_step

MAX_MESSAGES_PER_CHUNK = 256

_REFERENCE_KEY = "$ref"
_REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]|\\.)*+")\}'
_CALL_KEYS = ["conv_id", "call_id"]


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row (conv_id, position, role, call_id, json, problems) per text message, tool call and tool result.

    Positions start at 0 and follow turn order, with null turns first and ties broken deterministically. A message's
    text is followed by its calls in dependency order, otherwise in their listed order; calls in or dependent on a
    cycle come last. A result directly follows the first call with its id, wherever it was logged; an orphan result
    stays at its own turn. Input rows are deduplicated, and rows with a null conv_id form one conversation.

    `json` has sorted keys, no whitespace and no null fields. Arguments that are not valid JSON are kept as strings.
    Possible problems are missing_id, duplicate_id, missing_result, duplicate_result, orphan_result, unknown_tool,
    bad_json, cycle, unknown_reference, forward_reference, and `path: keyword` for each schema violation.
    A tool whose schema is not valid JSON is treated as unknown. If a name has several schemas, the
    lexicographically greatest is used.
    """
    columns = ["turn", "role", "text", "tool_calls", "tool_call_id"]
    messages = save_step(
        messages.select("conv_id", *columns)
        .distinct()
        .withColumn("message", xxhash64(to_json(struct(*columns))))
    )
    is_result = col("role").eqNullSafe("tool")
    calls = save_step(_calls(messages))
    results = messages.filter(is_result).withColumnRenamed("tool_call_id", "call_id")
    call_stats = save_step(
        calls.select(*_CALL_KEYS, "place")
        .unionByName(results.select(*_CALL_KEYS), allowMissingColumns=True)
        .filter("call_id IS NOT NULL")
        .groupBy(*_CALL_KEYS)
        .agg(
            F.min("place").alias("called_at"),
            count("place").alias("n_calls"),
            count_if(isnull("place")).alias("n_results"),
        )
    ).hint("shuffle_hash")

    needs_text_row = ~is_result & (
        isnotnull("text") | ~exists("tool_calls", isnotnull).eqNullSafe(True)
    )
    text_rows = messages.filter(needs_text_row).select(
        "conv_id",
        _message_sort_key(lit(-1)).alias("place"),
        "role",
        lit(None).cast("string").alias("call_id"),
        _to_json_object(content=col("text"), role=col("role")).alias("json"),
        _collect_validation_errors().alias("problems"),
    )
    row_dfs = [
        text_rows,
        _build_call_rows(calls, call_stats, tools),
        _build_result_rows(results, call_stats),
    ]
    combined_df = save_step(reduce(DataFrame.unionByName, row_dfs))
    numbered_df = with_row_number(
        combined_df, ["conv_id"], ["place", is_result, xxhash64("json")], "position"
    )
    return numbered_df.select(
        "conv_id",
        (col("position") - 1).alias("position"),
        "role",
        "call_id",
        "json",
        "problems",
    )


def format_conversations(
    messages: DataFrame, tools: DataFrame, piece_messages: int = MAX_MESSAGES_PER_CHUNK
) -> DataFrame:
    """Aggregate the output of `link_tool_calls` into `{"messages":[...]}` documents.

    Returns (conv_id, piece, json, n_messages, n_calls, problems). Conversations with more than `piece_messages`
    messages are split into chunks to bound row size. Each problem is prefixed with the position of its message.
    """
    sorted_messages = array_sort(collect_list(struct("position", "json", "problems")))
    return (
        link_tool_calls(messages, tools)
        .withColumn(
            "problems",
            transform("problems", lambda problem: concat_ws(" ", "position", problem)),
        )
        .groupBy("conv_id", expr(f"position div {piece_messages}").alias("piece"))
        .agg(
            format_string(
                '{"messages":[%s]}', array_join(sorted_messages["json"], ",")
            ).alias("json"),
            count("*").alias("n_messages"),
            count_if(col("json").startswith('{"role":"assistant","tool_calls":')).alias(
                "n_calls"
            ),
            flatten(sorted_messages["problems"]).alias("problems"),
        )
    )


def _message_sort_key(step: Column) -> Column:
    """Build the sort key within a conversation. Message text uses step -1."""
    return struct("turn", "message", step.alias("step"))


def _to_json_object(**fields: Column) -> Column:
    return to_json(_sorted_struct(**fields))


def _sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _collect_validation_errors(**conditions: Column) -> Column:
    error_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return array_compact(error_names.cast("array<string>"))


def _calls(messages: DataFrame) -> DataFrame:
    """Return one row per tool call, with its sort key (`place`) and references outside its message (`outside`)."""

    def parse_call(call: Column, index: Column) -> Column:
        return call.withField("index", index).withField(
            "value", parse_json_strict(call["arguments"])
        )

    def with_references(call: Column) -> Column:
        quoted_ids = regexp_extract_all(to_json(call["value"]), lit(_REFERENCE_PATTERN))
        references = transform(quoted_ids, lambda text: parse_json(text).cast("string"))
        return call.withField("references", coalesce(references, array()))

    parsed_calls = transform(
        transform(array_compact("tool_calls"), parse_call), with_references
    )
    # Explode a single-element array to stop Spark from re-evaluating the expression everywhere it is used.
    parsed_df = messages.filter("size(tool_calls) > 0").withColumn(
        "calls", explode(array(parsed_calls))
    )
    exploded_df = parsed_df.select(
        "*", posexplode(_topological_sort_calls(col("calls"))).alias("step", "call")
    )
    return exploded_df.select(
        "conv_id",
        _message_sort_key(col("step")).alias("place"),
        col("call.id").alias("call_id"),
        *(
            col(f"call.{name}").alias(name)
            for name in ("name", "arguments", "is_blocked")
        ),
        to_json("call.value").alias("canonical"),
        array_except("call.references", "calls.id").alias("outside"),
    )


def _topological_sort_calls(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm. Each pass emits the calls with no pending dependencies."""

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def has_pending_deps(call: Column) -> Column:
            return arrays_overlap(call["references"], state["ids"])

        pending = F.filter(state["waiting"], has_pending_deps)
        ready = F.filter(state["waiting"], lambda call: ~has_pending_deps(call))
        return _sorted_struct(
            done=concat(state["done"], ready),
            waiting=pending,
            ids=array_compact(pending["id"]),
        )

    def finalize(state: Column) -> Column:
        def with_blocked_flag(call: Column, index: Column) -> Column:
            return call.withField("is_blocked", index >= size(state["done"]))

        return transform(concat(state["done"], state["waiting"]), with_blocked_flag)

    initial_state = _sorted_struct(
        done=F.slice(calls, 1, 0), waiting=calls, ids=array_compact(calls["id"])
    )
    return aggregate(calls, initial_state, emit_ready_calls, finalize)


def _build_call_rows(
    calls: DataFrame, call_stats: DataFrame, tools: DataFrame
) -> DataFrame:
    references = calls.select("conv_id", "place", explode("outside").alias("call_id"))
    invalid_references = (
        lookup_join(references, call_stats, _CALL_KEYS)
        .filter("called_at IS NULL OR called_at > place")
        .groupBy("conv_id", "place")
        .agg(
            bool_or(isnull("called_at")).alias("is_unknown"),
            (count("called_at") > 0).alias("is_forward"),
        )
    )
    schemas = max_row_per_key(tools.filter("name IS NOT NULL"), ["name"], "parameters")
    schemas = schemas.select(
        "name", parse_json_strict(col("parameters")).alias("rules")
    )
    joined_df = lookup_join(
        lookup_join(calls, call_stats, _CALL_KEYS),
        invalid_references,
        ["conv_id", "place"],
    )

    def serialize_call(arguments: Column) -> Column:
        call = _sorted_struct(arguments=arguments, id=col("call_id"), name=col("name"))
        return _to_json_object(role=lit("assistant"), tool_calls=array(call))

    parsed_arguments = parse_json("canonical")
    validation_errors = _collect_validation_errors(
        missing_id=isnull("call_id"),
        duplicate_id=col("n_calls") > 1,
        missing_result=col("n_results") == 0,
        unknown_tool=isnull("rules"),
        bad_json=isnull("canonical"),
        cycle=col("is_blocked"),
        unknown_reference=col("is_unknown"),
        forward_reference=col("is_forward"),
    )
    schema_violations = when(
        isnotnull("canonical"),
        find_schema_violations(parsed_arguments, col("rules"), _REFERENCE_KEY),
    )
    return lookup_join(joined_df, schemas, ["name"]).select(
        "conv_id",
        "place",
        lit("assistant").alias("role"),
        "call_id",
        when(isnull("canonical"), serialize_call(col("arguments")))
        .otherwise(serialize_call(parsed_arguments))
        .alias("json"),
        concat(validation_errors, coalesce(schema_violations, array())).alias(
            "problems"
        ),
    )


def _build_result_rows(results: DataFrame, call_stats: DataFrame) -> DataFrame:
    return lookup_join(results, call_stats, _CALL_KEYS).select(
        "conv_id",
        coalesce("called_at", _message_sort_key(lit(-1))).alias("place"),
        "role",
        "call_id",
        _to_json_object(
            content=col("text"), role=col("role"), tool_call_id=col("call_id")
        ).alias("json"),
        _collect_validation_errors(
            orphan_result=isnull("called_at"), duplicate_result=col("n_results") > 1
        ).alias("problems"),
    )
