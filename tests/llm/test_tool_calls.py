"""All conversations and tools in these tests are synthetic."""

from __future__ import annotations

import json
from graphlib import CycleError, TopologicalSorter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from quotelake.llm.json_checks import canonical_json, find_schema_violations
from quotelake.llm.tool_calls import MESSAGES_SCHEMA, format_conversations

STOP_SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string"}},
    "required": ["city"],
}
TRIP_SCHEMA = {
    "type": "object",
    "properties": {
        "stops": {"type": "array", "items": STOP_SCHEMA},
        "days": {"type": "integer", "minimum": 1, "maximum": 30},
        "by": {"enum": ["rail", 2, None]},
        "note": {"type": ["string", "null"]},
        "tags": {"additionalProperties": {"type": "boolean"}},
    },
    "required": ["stops"],
    "additionalProperties": False,
}


def make_message_turn(turn, text, role="user", conv_id=1):
    return conv_id, turn, role, text, None, None


def make_tool_call_turn(turn, *tool_calls, conv_id=1):
    return conv_id, turn, "assistant", None, None, list(tool_calls)


def make_tool_call(call_id, *depends_on, name="any", arguments=None):
    return call_id, name, arguments, list(depends_on) or None


def result(turn, call_id, text="done", conv_id=1):
    return conv_id, turn, "tool", text, call_id, None


def summarize_record(record):
    prefixes = {"message": "", "tool_call": ">", "tool_result": "<"}
    items = json.loads(record.json)["items"]
    return [
        f"{prefixes[item['type']]}{item.get('call_id', item.get('role'))}"
        for item in items
    ]


@pytest.fixture
def tools(spark):
    rows = [
        ("trip", json.dumps(TRIP_SCHEMA)),
        ("any", None),
        ("any", "not a schema"),
        (None, "{}"),
    ]
    return spark.createDataFrame(rows, "name string, parameters string")


@pytest.fixture
def formatted(spark, tools):
    def format_rows(rows, **options):
        extra_columns = dict.fromkeys(
            ["place", "part", "id", "json", "faults", "call"], lit("theirs")
        )
        messages_df = (
            spark.createDataFrame(rows, MESSAGES_SCHEMA)
            .coalesce(2)
            .withColumns(extra_columns)
        )
        return (
            format_conversations(messages_df, tools, **options)
            .sort("conv_id", "part")
            .collect()
        )

    return format_rows


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_canonical_json(spark):
    expected = {
        ' { "b" : [1.50, {"z":null, "y":"\\u00e9"}],\n"a":true} ': (
            '{"a":true,"b":[1.5,{"y":"é","z":null}]}'
        ),
        "12345678901234567890.10": "12345678901234567890.1",
        "null": "null",
        **dict.fromkeys(
            ['{"a":1,"a":2}', '{"a":1} x', "1,2", "1,0] [1", "{'a':1}", "{", "", None]
        ),
    }
    assert evaluate(spark, canonical_json(col("text")), expected) == expected


def test_finds_schema_violations_at_any_depth(spark):
    expected = {
        '{"stops":[{"city":"Ur"}],"days":2.0,"by":null,"note":null,"tags":{"x":true}}': [],
        '{"stops":[],"by":2,"days":30}': [],
        "{}": ["missing_argument:$.stops"],
        "[]": ["wrong_type:$"],
        '{"stops":null,"by":"2"}': ["not_in_enum:$.by", "wrong_type:$.stops"],
        '{"stops":[],"days":0.5}': ["out_of_range:$.days", "wrong_type:$.days"],
        '{"stops":[],"days":"99","x":1}': [
            "unexpected_argument:$.x",
            "wrong_type:$.days",
        ],
        '{"stops":[{"city":1},{}],"tags":{"x":0}}': [
            "missing_argument:$.stops[1].city",
            "wrong_type:$.stops[0].city",
            "wrong_type:$.tags.x",
        ],
    }
    violations_col = find_schema_violations(
        *map(canonical_json, [col("text"), lit(json.dumps(TRIP_SCHEMA))])
    )
    assert evaluate(spark, violations_col, expected) == expected


def test_formats_conversation_as_one_canonical_record(formatted):
    trip_call = make_tool_call("t", name="trip", arguments='{"stops": [], "days": 3}')
    rows = [
        result(3, "t"),
        make_message_turn(2, "Hurry"),
        make_tool_call_turn(1, trip_call),
        make_message_turn(0, 'Plan "it"\n'),
    ]
    [record] = formatted(rows + rows)
    assert record[:6] == (1, 0, 5, 1, True, [])
    assert record.json == (
        '{"items":[{"content":"Plan \\"it\\"\\n","role":"user","type":"message"},'
        '{"content":"","role":"assistant","type":"message"},'
        '{"arguments":{"days":3,"stops":[]},"call_id":"t","name":"trip","type":"tool_call"},'
        '{"call_id":"t","content":"done","type":"tool_result"},'
        '{"content":"Hurry","role":"user","type":"message"}]}'
    )


def test_calls_are_topologically_sorted(formatted):
    rng, graphs, rows = Random(1), [], []
    for conv_id in range(60):
        graphs.append(
            {a: [b for b in "abcdefg" if rng.random() < 0.12] for a in "abcdefg"}
        )
        tool_calls = [
            make_tool_call(call_id, *dependencies)
            for call_id, dependencies in graphs[-1].items()
        ]
        rows.append(make_tool_call_turn(0, *tool_calls, conv_id=conv_id))
        rows += [
            result(rng.randrange(9), call_id, conv_id=conv_id) for call_id in graphs[-1]
        ]
    records = formatted(rows)
    for graph, record in zip(graphs, records, strict=True):
        call_order = [item[1:] for item in summarize_record(record)[1::2]]
        assert summarize_record(record)[2::2] == [
            f"<{call_id}" for call_id in call_order
        ]
        try:
            TopologicalSorter(graph).prepare()
        except CycleError:
            assert record.problems == ["cyclic_dependency"] and sorted(
                call_order
            ) == sorted(graph)
        else:
            assert record.valid
            assert all(
                call_order.index(b) < call_order.index(a)
                for a in graph
                for b in graph[a]
            )
    assert 10 < sum(record.valid for record in records) < 50


def test_long_dependency_chain_is_fully_sorted(formatted):
    chain = [make_tool_call(f"c{i}", f"c{i + 1}") for i in range(1000)] + [
        make_tool_call("c1000")
    ]
    [record] = formatted([make_tool_call_turn(0, *chain)])
    assert summarize_record(record)[1:] == [f">c{i}" for i in range(1000, -1, -1)]


def test_dependency_on_duplicate_id_applies_to_all_matching_calls(formatted):
    [record] = formatted(
        [
            make_tool_call_turn(
                0,
                make_tool_call("c", "a", None),
                make_tool_call("a"),
                make_tool_call("a", "b"),
                make_tool_call("b"),
            )
        ]
    )
    assert summarize_record(record)[1:] == [">a", ">b", ">a", ">c"]
    assert record.problems == ["duplicate_id", "missing_result", "unknown_dependency"]


def test_reports_validation_errors_without_dropping_items(formatted):
    completed_call = [make_tool_call_turn(0, make_tool_call("a")), result(1, "a")]
    cases = [
        (
            [
                *completed_call,
                make_tool_call_turn(2, make_tool_call("b", "a")),
                result(3, "b"),
            ],
            [],
        ),
        (
            [
                *completed_call,
                make_tool_call_turn(-2, make_tool_call("b", "a")),
                result(3, "b"),
            ],
            ["unknown_dependency"],
        ),
        (
            [*completed_call, make_tool_call_turn(2, make_tool_call("a"))],
            ["duplicate_id"],
        ),
        ([*completed_call, result(1, "a", "again")], ["duplicate_result"]),
        (
            [make_tool_call_turn(0, make_tool_call(None)), result(1, None)],
            ["missing_result", "orphan_result"],
        ),
        ([make_tool_call_turn(0, None)], ["missing_result", "unknown_tool"]),
        (
            [
                make_tool_call_turn(0, make_tool_call("a", name="fly")),
                completed_call[1],
            ],
            ["unknown_tool"],
        ),
        (
            [
                make_tool_call_turn(0, make_tool_call("a", arguments="{oops")),
                completed_call[1],
            ],
            ["malformed_arguments"],
        ),
        (
            [
                make_tool_call_turn(0, make_tool_call("a", name="trip")),
                completed_call[1],
            ],
            ["missing_argument:$.stops"],
        ),
        (
            [
                make_message_turn(None, None),
                make_message_turn(0, "x" * 10**6),
                make_message_turn(0, ""),
            ],
            ["missing_turn"],
        ),
        ([make_message_turn(0, "Who am I?", None)], ["missing_role"]),
    ]
    rows = [
        (i or None, *row[1:])
        for i, (messages, _) in enumerate(cases)
        for row in messages
    ]
    for record, (messages, expected_problems) in zip(
        formatted(rows), cases, strict=True
    ):
        assert record.problems == expected_problems
        assert len(summarize_record(record)) == sum(
            1 + len(row[5] or []) for row in messages
        )


def test_splits_long_conversation_into_parts(formatted):
    rows = [
        make_tool_call_turn(0, make_tool_call("a")),
        *[make_message_turn(1, f"tie {i}") for i in range(7)],
        result(9, "a"),
    ]
    records = formatted(
        [*rows, make_message_turn(0, "short", conv_id=2)], max_messages=3
    )
    assert [(*record[:2], summarize_record(record)) for record in records] == [
        (1, 0, ["assistant", ">a", "<a", "user", "user"]),
        (1, 1, ["user"] * 3),
        (1, 2, ["user"] * 2),
        (2, 0, ["user"]),
    ]


def test_formats_message_only_and_empty_tables_without_python_udfs(
    spark, sample, tools, formatted
):
    turns_df = spark.read.parquet(f"{sample}/conversations.parquet")
    records_df = format_conversations(turns_df, tools)
    assert sum(record.n_items for record in records_df.collect()) == turns_df.count()
    assert "Python" not in records_df._jdf.queryExecution().executedPlan().toString()
    assert formatted([]) == []
