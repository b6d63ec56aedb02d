"""All chat turns, tools and tool results here are synthetic test data."""

import json

import pytest
from pyspark.sql.functions import col, lit

from reeltally.llm.json_values import parse_json_strict, find_schema_violations
from reeltally.llm.tables import read_table
from reeltally.llm.tool_calls import (
    MESSAGES_SCHEMA,
    build_conversation_items,
    format_conversations,
)
from tests.llm.support import (
    has_efficient_jvm_plan,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, sample_dir, values

FORECAST_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "unit": {"enum": ["C", "F", 0]},
        "note": {"type": ["string", "null"]},
        "version": {"const": 2},
        "days": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {
                "type": "object",
                "properties": {
                    "hour": {"type": "integer", "minimum": 0, "maximum": 23}
                },
            },
        },
    },
}


def make_turn(conv_id, turn, role, text, *calls):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": role,
        "text": text,
        "tool_calls": list(calls) or None,
    }


def make_tool_call(call_id, city="Oslo", **overrides):
    return {
        "id": call_id,
        "name": "forecast",
        "arguments": json.dumps({"city": city}),
    } | overrides


def result(conv_id, turn, call_id, text="mild"):
    return make_turn(conv_id, turn, "tool", text) | {"tool_call_id": call_id}


CONVERSATION_LOG = [
    make_turn(1, 0, "user", 'Wie "warm" wird\'s?\n'),
    make_turn(
        1,
        1,
        "assistant",
        "",
        make_tool_call("c", "${a}${b}"),
        make_tool_call("b", "${a}"),
        make_tool_call("a"),
        make_tool_call("x"),
    ),
    *(result(1, 2, call_id) for call_id in "xcb"),
    make_turn(1, 3, "assistant", "Mild."),
    result(1, 4, "a"),
    result(1, 4, "a"),
    make_turn(
        2,
        0,
        "assistant",
        None,
        make_tool_call("p", "${q}"),
        make_tool_call("q", "${p}"),
        make_tool_call("r", "${late}"),
        make_tool_call("r"),
        make_tool_call(None),
    ),
    *(result(2, 1, call_id) for call_id in ("p", "q", "late")),
    result(2, 2, "p", "again"),
    result(2, 3, "a"),
    make_turn(
        2,
        4,
        "assistant",
        None,
        make_tool_call("late", name="unheard of"),
        make_tool_call("bad", arguments='{"city": '),
    ),
    make_turn(2, 5, "assistant", None, make_tool_call("blank", arguments=None)),
    make_turn(None, None, None, None),
    make_turn(None, 0, "user", "long " * 200_000),
    result(None, 1, None),
    make_turn(
        3,
        0,
        "assistant",
        "Checking.",
        make_tool_call("a", arguments='{ "unit" : "C",\n"city": "K\\u00f6ln" }'),
    ),
    result(3, 1, "a"),
]


@pytest.fixture(scope="module")
def tools(spark):
    rows = [{"name": "forecast", "parameters": json.dumps(FORECAST_SCHEMA)}] * 2 + [
        {"name": None, "parameters": None}
    ]
    return with_clashing_columns(make_df(spark, rows, "name STRING, parameters STRING"))


@pytest.fixture(scope="module")
def items(spark, tools):
    items_df = build_conversation_items(
        with_clashing_columns(make_df(spark, CONVERSATION_LOG, MESSAGES_SCHEMA)), tools
    )
    items_by_conversation = {}
    for conv_id, position, _, text, problems in values(items_df):
        items_by_conversation.setdefault(conv_id, []).append((text, problems))
        assert position == len(items_by_conversation[conv_id])
    return items_by_conversation


def outline(conversation):
    parsed_items = [(json.loads(text), problems) for text, problems in conversation]
    return [
        (item["type"], item.get("id", item.get("role")), *problems)
        for item, problems in parsed_items
    ]


def test_calls_are_ordered_after_results_they_depend_on(items):
    dependency_levels = [("a", "x"), ("b",), ("c",)]
    expected_tool_items = [
        (item_type, call_id)
        for level in dependency_levels
        for item_type in ("tool_call", "tool_result")
        for call_id in level
    ]
    assert outline(items[1]) == [
        ("message", "user"),
        *expected_tool_items,
        ("message", "assistant"),
    ]


def test_invalid_items_are_retained_with_validation_errors(items):
    assert outline(items[2]) == [
        ("tool_call", "r", "unanswered", "unresolved"),
        ("tool_call", "r", "duplicate_id"),
        ("tool_call", None, "missing_id"),
        ("tool_call", "p", "cycle"),
        ("tool_call", "q", "cycle"),
        ("tool_result", "p"),
        ("tool_result", "q"),
        ("tool_result", "p", "duplicate_result"),
        ("tool_result", "a", "orphan"),
        ("tool_call", "late", "unknown_tool"),
        ("tool_call", "bad", "unanswered", "invalid_json"),
        ("tool_result", "late"),
        ("tool_call", "blank", "unanswered", "$.city: required"),
    ]


def test_preserves_null_fields_and_long_texts(items):
    assert outline(items[None]) == [
        ("message", None),
        ("message", "user"),
        ("tool_result", None, "orphan"),
    ]
    assert json.loads(items[None][1][0])["content"] == "long " * 200_000


def test_output_json_is_canonical(items):
    assert (
        items[3][1][0]
        == '{"arguments":{"city":"Köln","unit":"C"},"id":"a","name":"forecast","type":"tool_call"}'
    )
    for text, _ in (item for conversation in items.values() for item in conversation):
        assert text == json.dumps(
            json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )


def test_validates_nested_arguments(spark):
    expected = {
        '{"city": "Rome", "unit": 0, "note": null, "version": 2, "days": [{"hour": 23.0, "more": 1}]}': [],
        '{"city": 12, "unit": "0", "note": false}': [
            "$.city: type",
            "$.note: type",
            "$.unit: enum",
        ],
        '{"town": "Rome", "version": 3}': [
            "$.city: required",
            "$.town: not allowed",
            "$.version: const",
        ],
        '{"city": "R", "days": []}': ["$.city: minLength", "$.days: minItems"],
        '{"city": null, "days": [null]}': ["$.city: type", "$.days[0]: type"],
        '{"city": "Rio de Janeiro", "days": [{"hour": -1}, {"hour": 24.5}, {}]}': [
            "$.city: maxLength",
            "$.days: maxItems",
            "$.days[0].hour: minimum",
            "$.days[1].hour: maximum",
            "$.days[1].hour: type",
        ],
        "[1]": ["$: type"],
        "null": ["$: type"],
    }
    arguments_df = make_df(spark, [{"text": text} for text in expected], "text STRING")
    violations = find_schema_violations(
        parse_json_strict(col("text")),
        parse_json_strict(lit(json.dumps(FORECAST_SCHEMA))),
    )
    assert dict(values(arguments_df.withColumn("violations", violations))) == expected


def test_each_call_is_validated_against_its_tool_schema(spark):
    nested_schema = {"items": {"items": {"items": {"type": "boolean"}}}}
    schemas = {
        "deep": json.dumps(nested_schema),
        "closed": "false",
        "broken": "{",
        "unstated": None,
        "zero": "0",
    }
    tool_rows = [
        {"name": name, "parameters": schema_json}
        for name, schema_json in schemas.items()
    ]
    calls = [
        make_tool_call(name, name=name, arguments='[1, [[true, "no"]]]')
        for name in schemas
    ]
    messages = [
        make_turn(1, 0, "assistant", None, *calls),
        *(result(1, 1, name) for name in schemas),
    ]
    items_df = build_conversation_items(
        make_df(spark, messages, MESSAGES_SCHEMA),
        make_df(spark, tool_rows, "name STRING, parameters STRING"),
    )
    problems_per_call = [
        list(problems)
        for _, problems in values(
            items_df.filter("type = 'tool_call'"), "position", "problems"
        )
    ]
    assert problems_per_call == [["$[1][0][1]: type"], ["$: not allowed"], [], [], []]


def test_strict_parser_returns_null_for_malformed_json(spark):
    malformed_texts = [
        None,
        "",
        "{",
        '{"a": 1} x',
        "1, 2",
        '1, "x"] [',
        '{"a": 1, "a": 2}',
        "{'a': 1}",
    ]
    malformed_df = make_df(
        spark, [{"text": text} for text in malformed_texts], "text STRING"
    )
    assert malformed_df.filter(parse_json_strict(col("text")).isNotNull()).isEmpty()


def test_conversations_without_tool_calls_are_chunked_losslessly(spark, tools):
    formatted_df = format_conversations(
        read_table(spark, sample_dir("sf0.001"), "conversations"),
        tools,
        items_per_part=3,
    )
    parts = [
        json.loads(text) for *_, text in values(formatted_df, "conv_id", "part", "json")
    ]
    turns = sorted(
        read_sample_rows("conversations"), key=lambda row: (row["conv_id"], row["turn"])
    )
    assert max(len(part["items"]) for part in parts) == 3
    assert [
        (part["conv_id"], item["role"], item["content"])
        for part in parts
        for item in part["items"]
    ] == [(row["conv_id"], row["role"], row["text"]) for row in turns]
    assert has_efficient_jvm_plan(formatted_df)


def test_empty_input_returns_no_rows(spark, tools):
    assert format_conversations(
        make_df(spark, [], MESSAGES_SCHEMA), tools.limit(0)
    ).isEmpty()
