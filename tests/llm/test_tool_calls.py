"""Tests for tool call linking, validation and formatting. All conversations are synthetic."""

import json

from pyspark.sql.functions import col, lit

from jobscope.llm.json_schema import parse_json_strict, find_schema_violations
from jobscope.llm.tool_calls import format_conversations, link_tool_calls
from tests.support import make_df, get_physical_plan, rows

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
ADD_TOOL_SCHEMA = {
    "type": "object",
    "required": ["a"],
    "properties": {"a": {"type": "integer"}},
}


def make_input_dfs(spark, messages):
    tool_schemas = [
        *2 * [("add", json.dumps(ADD_TOOL_SCHEMA))],
        ("torn", "{"),
        (None, None),
    ]
    tools_df = make_df(spark, "name string, parameters string", tool_schemas)
    conflicting_columns = dict.fromkeys(
        ["place", "message", "json", "position", "call_id"], lit("extra")
    )
    return (
        make_df(spark, MESSAGES_SCHEMA, messages).withColumns(conflicting_columns),
        tools_df,
    )


def make_tool_call_message(conv_id, turn, *calls, text=None):
    tool_calls = [
        dict(zip(["id", "name", "arguments"], call)) if call else None for call in calls
    ]
    return conv_id, turn, "assistant", text, tool_calls, None


def add(call_id, a=1):
    return call_id, "add", json.dumps({"a": {"$ref": a} if isinstance(a, str) else a})


def result(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def test_conversation_is_ordered_and_serialized_as_canonical_json(spark):
    messages = [
        result(1, 0, "late", "2"),
        (1, 1, "user", 'Add "é"\n', None, None),
        make_tool_call_message(
            1,
            2,
            add("late", "early"),
            ("early", "add", '{ "z": {"y": [1.50, null], "x": "\\u00e9"}, "a": 1 }'),
        ),
        (1, 3, "assistant", "Done.", [], None),
        result(1, 4, "early", "1"),
    ]
    early_call = {
        "id": "early",
        "name": "add",
        "arguments": {"z": {"y": [1.5, None], "x": "é"}, "a": 1},
    }
    expected = [
        {"role": "user", "content": 'Add "é"\n'},
        {"role": "assistant", "tool_calls": [early_call]},
        {"role": "tool", "tool_call_id": "early", "content": "1"},
        {
            "role": "assistant",
            "tool_calls": [
                {"id": "late", "name": "add", "arguments": {"a": {"$ref": "early"}}}
            ],
        },
        {"role": "tool", "tool_call_id": "late", "content": "2"},
        {"role": "assistant", "content": "Done."},
    ]
    canonical_json = json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    formatted_df = format_conversations(*make_input_dfs(spark, messages * 2))
    assert rows(formatted_df) == [(1, 0, canonical_json, 6, 2, [])]
    assert "Python" not in get_physical_plan(
        formatted_df
    ) and "Arrow" not in get_physical_plan(formatted_df)


def test_calls_are_topologically_sorted_and_cycles_are_flagged(spark):
    diamond_call = (
        "d",
        "add",
        json.dumps({"a": {"$ref": "b"}, "more": [{"$ref": "c"}]}),
    )
    calls = (
        add("x", "y"),
        diamond_call,
        add("c", "b"),
        add("y", "x"),
        add("b", "a"),
        add("z", "x"),
        add("a"),
    )
    message = make_tool_call_message(1, 0, *calls)
    linked_rows = rows(
        link_tool_calls(*make_input_dfs(spark, [message])),
        "position",
        "call_id",
        "problems",
    )
    assert [(call_id, "cycle" in problems) for _, call_id, problems in linked_rows] == [
        (call_id, call_id in "xyz") for call_id in "abcdxyz"
    ]


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = [
        ([make_tool_call_message(0, 0, add("a"))], [["missing_result"]]),
        (
            [result(1, 0, "a"), result(1, 1, None)],
            [["orphan_result"], ["orphan_result"]],
        ),
        (
            [
                make_tool_call_message(2, 0, add("a")),
                result(2, 1, "a"),
                result(2, 2, "a"),
            ],
            [[], *2 * [["duplicate_result"]]],
        ),
        (
            [make_tool_call_message(3, 0, add("a"), add("a")), result(3, 1, "a")],
            [["duplicate_id"], [], ["duplicate_id"]],
        ),
        (
            [make_tool_call_message(4, 0, (None, "torn", "{}"))],
            [["missing_id", "unknown_tool"]],
        ),
        (
            [
                make_tool_call_message(5, 0, ("a", "add", '{"a": 1} and')),
                result(5, 1, "a"),
            ],
            [["bad_json"], []],
        ),
        (
            [make_tool_call_message(6, 0, add("a", 1.5)), result(6, 1, "a")],
            [["$.a: type"], []],
        ),
        (
            [make_tool_call_message(7, 0, add("a", "gone"))],
            [["missing_result", "unknown_reference"]],
        ),
        (
            [
                make_tool_call_message(8, 0, add("a", "b")),
                make_tool_call_message(8, 1, add("b", "a")),
            ],
            [["missing_result", "forward_reference"], ["missing_result"]],
        ),
        (
            [make_tool_call_message(9, None, (None, None, None), text="")],
            [[], ["missing_id", "unknown_tool", "bad_json"]],
        ),
        ([make_tool_call_message(10, 0, None)], [[]]),
        ([(None,) * 6, (None, None, "user", "x" * 1_000_000, None, None)], [[], []]),
    ]
    all_messages = [message for messages, _ in cases for message in messages]
    linked_rows = rows(
        link_tool_calls(*make_input_dfs(spark, all_messages)),
        "conv_id",
        "position",
        "problems",
    )
    for messages, problems in cases:
        assert [row[1:] for row in linked_rows if row[0] == messages[0][0]] == list(
            enumerate(problems)
        )


def test_long_conversation_is_split_into_chunks(spark, many_partitions):
    messages = [
        (1, turn // 2, "user", str(turn // 2), None, str(turn)) for turn in range(500)
    ]
    chunks = rows(
        format_conversations(*make_input_dfs(spark, messages), piece_messages=64),
        "piece",
        "json",
    )
    contents = [
        message["content"]
        for _, chunk in chunks
        for message in json.loads(chunk)["messages"]
    ]
    assert len(chunks) == 8 and contents == [message[3] for message in messages]


def test_empty_tables(spark):
    messages_df, tools_df = make_input_dfs(
        spark, [make_tool_call_message(1, 0, add("a"))]
    )
    assert format_conversations(messages_df.limit(0), tools_df).isEmpty()
    assert format_conversations(messages_df, tools_df.limit(0)).first().problems == [
        "0 missing_result",
        "0 unknown_tool",
    ]


def test_json_schema_keywords(spark):
    nested_schema, nested_value = {"type": "null"}, 0
    for _ in range(6):
        nested_schema = {"properties": {"k": {"items": nested_schema}}}
        nested_value = {"k": [nested_value]}
    cases = [
        ({"type": "integer"}, 2.0, []),
        ({"type": "integer"}, "2", ["$: type"]),
        ({"type": "number"}, True, ["$: type"]),
        ({"type": ["string", "null"]}, None, []),
        ({"type": "string"}, {"$ref": "later"}, []),
        ({"enum": [1, "a", {"b": 1, "c": 2}]}, {"c": 2, "b": 1}, []),
        ({"enum": [1, "a"]}, "1", ["$: enum"]),
        ({"const": 3}, 4, ["$: const"]),
        ({"minimum": 1, "maximum": 3}, 3, []),
        ({"minimum": 1, "minLength": 5}, -0.5, ["$: minimum"]),
        (
            {"maximum": 1, "maxLength": 1, "pattern": "^a"},
            "99",
            ["$: maxLength", "$: pattern"],
        ),
        (
            {"minItems": 3, "items": {"type": "boolean"}},
            [True, None],
            ["$: minItems", "$[1]: type"],
        ),
        (
            {"required": ["a", "b"], "additionalProperties": False},
            {"a": 0},
            ["$.a: not allowed", "$.b: required"],
        ),
        (nested_schema, nested_value, [f"${'.k[0]' * 6}: type"]),
    ]
    serialized_cases = [(i, *map(json.dumps, case[:2])) for i, case in enumerate(cases)]
    cases_df = make_df(spark, "n int, rules string, value string", serialized_cases)
    violations_col = find_schema_violations(
        parse_json_strict(col("value")), parse_json_strict(col("rules")), "$ref"
    )
    assert [
        violations for _, violations in rows(cases_df.select("n", violations_col))
    ] == [case[2] for case in cases]


def test_strict_parsing_accepts_only_a_single_valid_json_value(spark):
    texts = ["[1]", "", "1, 2", "1] x", '{"a": 1, "a": 2}', "{'a': 1}", None]
    valid_df = make_df(spark, "text string", zip(texts)).filter(
        parse_json_strict(col("text")).isNotNull()
    )
    assert rows(valid_df) == [("[1]",)]
