"""Tests for linking, ordering, validating and serialising tool calls, using synthetic chat turns."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mansard.llm.tool_calls import link_tool_calls
from mansard.llm.tool_schemas import violations
from mansard.session import create_local_df

TOOLS = {
    "echo": {"type": "object"},
    "add": {
        "type": "object",
        "properties": {"x": {"type": "number"}},
        "required": ["x"],
    },
}


def call(call_id, name="echo", **arguments) -> str:
    fields = {"name": name, "id": call_id, "arguments": arguments}
    return f"<tool_call>{json.dumps(fields)}</tool_call>"


def result(call_id, content="ok") -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def format_tool_results(call_ids: str) -> str:
    return "\n".join(map(result, call_ids))


DEPENDENT_CALLS = call("d", v="${b} ${c}") + call("b", v="${a}") + call("a") + call("c")
CYCLIC_CALLS = call("a", v="${b}") + call("b", v="${a}")
NON_CANONICAL_JSON = json.dumps('{"z": 1.50, "a": {"y": [2.0, null], "b": "\\u00e9"}}')
INVALID_CALLS = (
    call("a", v="${z}") + call("b", "add", x="1") + call("c", "absent") + call(None)
)
MALFORMED_CALLS = '<tool_call>{"id": "y"} and more</tool_call><tool_call>{"i'
CONVERSATIONS = {
    "ordered": [
        (0, "user", "Go."),
        (1, "assistant", "On it." + DEPENDENT_CALLS),
        (2, "tool", format_tool_results("dc")),
        (3, "user", "Well?"),
        (4, "tool", format_tool_results("ab")),
        (5, "assistant", call("e", v=["${d}"])),
        (6, "tool", result("e")),
    ],
    "canonical": [
        (
            0,
            "assistant",
            '<tool_call> {"id": 7, "name": "echo",\n"arguments": '
            + NON_CANONICAL_JSON
            + "} ",
        ),
        (1, "tool", result("7", {"b": 'say "hi"\n', "a": 1})),
    ],
    "cyclic": [
        (0, "assistant", CYCLIC_CALLS + call("c", v="${b}") + call("d")),
        (1, "tool", format_tool_results("abcd")),
    ],
    "broken": [
        (0, "assistant", INVALID_CALLS),
        (1, "tool", format_tool_results("aacq")),
        (2, "assistant", call("a") + call("z") + MALFORMED_CALLS),
        (3, "tool", result("z")),
        (4, "user", call("u")),
    ],
    None: [
        (None, "user", "last"),
        (1, None, None),
        (1, None, None),
        (2, "user", "x" * 300_000),
        (2, "user", "a tie"),
        (0, "assistant", call("a")),
        (3, "tool", result("a")),
    ],
}


def make_turns_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id string, turn long, role string, text string"
    )
    return df.withColumns(
        {name: F.lit(0) for name in ("kind", "position", "part", "call_id")}
    )


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (conv_id, *turn) for conv_id, turns in CONVERSATIONS.items() for turn in turns
    ]
    linked_rows = (
        link_tool_calls(make_turns_df(spark, rows[::-1]), TOOLS)
        .orderBy("position")
        .collect()
    )
    return {
        conv_id: [row for row in linked_rows if row.conv_id == conv_id]
        for conv_id in CONVERSATIONS
    }


def test_calls_are_topologically_sorted_and_followed_by_results(linked):
    rows = linked["ordered"]
    assert "".join(row.call_id or "." for row in rows) == "..aaccbbdd.ee"
    assert [row.kind for row in rows[2:10]] == ["call", "result"] * 4
    assert not any(row.problems for row in rows)


def test_messages_are_canonical_json_with_contiguous_positions(linked):
    for rows in linked.values():
        assert [row.position for row in rows] == list(range(len(rows)))
        for row in rows:
            options = {
                "sort_keys": True,
                "separators": (",", ":"),
                "ensure_ascii": False,
            }
            assert row.message == json.dumps(json.loads(row.message), **options)
    assert [row.message for row in linked["canonical"]] == [
        '{"role":"assistant","tool_calls":'
        '[{"arguments":{"a":{"b":"é","y":[2,null]},"z":1.5},"id":"7","name":"echo"}]}',
        '{"content":{"a":1,"b":"say \\"hi\\"\\n"},"name":"echo","role":"tool","tool_call_id":"7"}',
    ]


def test_cyclic_calls_and_their_dependents_sort_last(linked):
    calls = [
        (row.call_id, row.problems) for row in linked["cyclic"] if row.kind == "call"
    ]
    assert calls == [("d", []), ("a", ["cycle"]), ("b", ["cycle"]), ("c", ["cycle"])]


def test_invalid_calls_and_results_are_retained_with_error_codes(linked):
    assert [(row.kind, row.call_id, *row.problems) for row in linked["broken"]] == [
        ("call", "a", "unresolved_input"),
        ("result", "a"),
        ("call", "b", "$.x: type", "unanswered"),
        ("call", "c", "unknown_tool"),
        ("result", "c"),
        ("call", None, "missing_id", "unanswered"),
        ("result", "a", "duplicate_id"),
        ("result", "q", "orphan"),
        ("call", "a", "duplicate_id"),
        ("call", "z"),
        ("result", "z"),
        ("call", None, "malformed", "unanswered"),
        ("call", None, "malformed", "unanswered"),
        ("message", None),
    ]


def test_handles_nulls_ties_duplicates_and_empty_input(spark, linked):
    assert [row.turn for row in linked[None]] == [0, 3, 1, 2, 2, None]
    assert linked[None][2].message == '{"content":"","role":"unknown"}'
    assert link_tool_calls(make_turns_df(spark, []), {}).isEmpty()


def test_large_conversation_with_reused_call_id_is_spread_across_partitions(
    spark, as_on_a_cluster
):
    turns_df = spark.range(12_000).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "assistant").otherwise("tool").alias("role"),
        F.when(F.col("id") % 2 == 0, call("a")).otherwise(result("a")).alias("text"),
    )
    linked_df = link_tool_calls(turns_df, TOOLS)
    rows = linked_df.select("turn", "position", F.spark_partition_id()).collect()
    assert len(rows) == 12_000 and all(turn == position for turn, position, _ in rows)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 6000


def test_json_schema_keywords_are_validated_at_every_depth(spark):
    point_schema = {
        "type": "object",
        "properties": {"n": {"type": "integer", "minimum": 0, "maximum": 9}},
    }
    schema = {
        "type": "object",
        "required": ["name"],
        "additionalProperties": False,
        "properties": {
            "name": {
                "type": ["string", "null"],
                "minLength": 2,
                "maxLength": 3,
                "pattern": "^a",
            },
            "unit": {"enum": ["m", 1.5, None]},
            "points": {
                "type": "array",
                "items": point_schema,
                "minItems": 1,
                "maxItems": 2,
            },
            "tags": {"additionalProperties": {"type": "boolean"}},
        },
    }
    expected = {
        '{"name": "ab", "unit": 1.50, "points": [{"n": 9.0}], "tags": {"x": true}}': [],
        '{"name": null, "unit": null}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$.name: required", "$: additionalProperties"],
        '{"name": "b", "unit": "1.5"}': [
            "$.name: minLength",
            "$.name: pattern",
            "$.unit: enum",
        ],
        '{"name": "abcd", "points": []}': ["$.name: maxLength", "$.points: minItems"],
        '{"name": 12, "tags": {"x": 1}}': ["$.name: type", "$.tags.*: type"],
        '{"name": "ab", "points": [{"n": -1}, {"n": 9.5}, 3]}': [
            "$.points: maxItems",
            "$.points[].n: minimum",
            "$.points[].n: type",
            "$.points[].n: maximum",
            "$.points[]: type",
        ],
    }
    json_df = create_local_df(spark, zip(expected), "json string")
    violations_df = json_df.select("json", violations(F.parse_json("json"), schema))
    assert dict(violations_df.collect()) == expected
    with pytest.raises(ValueError, match="oneOf"):
        violations(F.parse_json("json"), {"oneOf": []})
