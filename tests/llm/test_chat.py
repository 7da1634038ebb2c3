"""All conversations and tools in these tests are synthetic."""

import json

import pytest

from sectorscope.llm.chat import TOOL_CALLS_SCHEMA, format_chats
from sectorscope.llm.tool_calls import (
    canonical_json,
    check_schema,
    prepare_calls,
    find_violations,
)
from tests.llm.support import with_colliding_columns

TOOL_SCHEMAS = {
    "find": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2},
            "days": {"type": "integer", "maximum": 7},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
    "any": {"type": "object"},
}


def make_tool_call(call_id, *depends_on, name="any", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def collect_formatted_chats(spark, rows, **options):
    schema = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
    turns_df = with_colliding_columns(
        spark.createDataFrame(
            [(*row, None, None)[:6] for row in rows], schema
        ).coalesce(2)
    )
    return (
        format_chats(turns_df, TOOL_SCHEMAS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def test_calls_are_sorted_by_dependency_and_followed_by_results(spark):
    calls = [
        make_tool_call("b", "a"),
        make_tool_call(
            "a", name="find", arguments='{ "days": 2.0, "city": "P\\u00e4rnu" }'
        ),
    ]
    rows = [
        (1, 4, "assistant", "Rain."),
        (1, 2, "tool", "B", None, "b"),
        (1, 5, "tool", "A", None, "a"),
    ]
    (chat,) = collect_formatted_chats(
        spark,
        [*rows, (1, 1, "assistant", "", calls), (1, 0, "user", 'The "weather"?\n')],
    )
    assert chat[:6] == (1, 0, 7, 2, [], True)
    assert chat.json == (
        '[{"content":"The \\"weather\\"?\\n","role":"user"},{"content":"","role":"assistant"},'
        '{"arguments":{"city":"Pärnu","days":2},"call_id":"a","name":"find","role":"tool_call"},'
        '{"call_id":"a","content":"A","name":"find","role":"tool"},'
        '{"arguments":{},"call_id":"b","depends_on":["a"],"name":"any","role":"tool_call"},'
        '{"call_id":"b","content":"B","name":"any","role":"tool"},{"content":"Rain.","role":"assistant"}]'
    )


def test_reports_invalid_call_references_without_dropping_messages(
    spark, like_a_cluster
):
    def make_result(conv_id, call_id):
        return (conv_id, 9, "tool", "done", None, call_id)

    rows = [(1, 0, "assistant", "", [make_tool_call("a")]), make_result(2, "a")]
    rows += [
        (3, 0, "assistant", "", [make_tool_call("a")]),
        make_result(3, "a"),
        make_result(3, "a"),
    ]
    rows += [
        (4, 0, "assistant", "", [make_tool_call("a")]),
        (4, 1, "assistant", "", [make_tool_call("a")]),
        make_result(4, "a"),
    ]
    rows += [
        (5, 0, "assistant", "", [make_tool_call("a", "b", "z")]),
        (5, 1, "assistant", "", [make_tool_call("b", "a")]),
    ]
    rows += [
        make_result(5, "a"),
        make_result(5, "b"),
        (6, 0, "assistant", "", [make_tool_call(None), None]),
        make_result(6, None),
    ]
    assert [
        (chat.n_messages, chat.problems)
        for chat in collect_formatted_chats(spark, rows)
    ] == [
        (2, ["a: missing_result"]),
        (1, ["a: orphan_result"]),
        (4, ["a: duplicate_result"]),
        (5, ["a: duplicate_call"] * 2),
        (6, ["a: unmet_dependency"]),
        (3, ["missing_result", "orphan_result"]),
    ]


def test_calls_in_dependency_cycles_sort_last():
    prepared_calls = prepare_calls(
        [
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "d"),
            make_tool_call("d"),
            make_tool_call("e", "e"),
        ],
        TOOL_SCHEMAS,
    )
    assert [(call["id"], call["problems"]) for call in prepared_calls] == [
        ("d", []),
        ("c", []),
        *((call_id, ["dependency_cycle"]) for call_id in "abe"),
    ]


@pytest.mark.parametrize(
    "name, arguments, problems",
    [
        ("find", '{"city": "Tartu", "days": 7}', []),
        (
            "find",
            '{"city": "T", "days": 8}',
            ["invalid_argument $.city minLength", "invalid_argument $.days maximum"],
        ),
        (
            "find",
            '{"days": true}',
            ["invalid_argument $.city required", "invalid_argument $.days type"],
        ),
        ("find", '{"city": "Tartu", "x": 1}', ["invalid_argument $.x unexpected"]),
        ("any", "[]", ["invalid_argument $ type"]),
        (None, "{}", ["unknown_tool"]),
        *(
            ("any", text, ["malformed_arguments"])
            for text in ("{", "NaN", "1e999", '"\\ud800"', "[" * 200 + "]" * 200)
        ),
    ],
)
def test_arguments_are_validated(name, arguments, problems):
    assert (
        prepare_calls(
            [make_tool_call("a", name=name, arguments=arguments)], TOOL_SCHEMAS
        )[0]["problems"]
        == problems
    )


def test_nested_schemas():
    schema = {"type": ["array", "null"], "maxItems": 2, "items": {"enum": [1, "x"]}}
    assert list(find_violations([1, True, "x"], schema)) == ["$ maxItems", "$[1] enum"]
    assert not list(find_violations(None, schema))
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


def test_splits_long_conversation_by_max_messages(spark, like_a_cluster):
    rows = [(1, turn, "user", str(turn)) for turn in range(950)] + [
        (1, None, "user", "late")
    ] * 300
    rows += [
        (1, -1, "assistant", "first", [make_tool_call("a")]),
        (1, 999, "tool", "result", None, "a"),
        (2, 0, "user", "hi"),
    ]
    *parts, short_chat = collect_formatted_chats(spark, rows, max_messages=100)
    assert [(part.part, part.n_messages) for part in parts] == list(
        enumerate([100] * 12 + [53])
    )
    contents = [
        message.get("content") for part in parts for message in json.loads(part.json)
    ]
    assert contents == ["first", None, "result", *map(str, range(950)), *["late"] * 300]
    assert short_chat[:3] == (2, 0, 1)


def test_handles_edge_case_rows(spark):
    long_text = "so long " * 300_000
    rows = [
        (None, None, None, None),
        (None, 0, "user", "\x1f"),
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
    ]
    assert [json.loads(chat.json) for chat in collect_formatted_chats(spark, rows)] == [
        [{"content": "\x1f", "role": "user"}, {"content": "", "role": "unknown"}],
        [{"content": long_text, "role": "user"}] * 2,
    ]
    assert collect_formatted_chats(spark, []) == []


def test_conversations_without_tools_round_trip(spark, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    chats = format_chats(turns_df, TOOL_SCHEMAS).orderBy("conv_id").collect()
    assert all(
        chat.valid and chat.json == canonical_json(json.loads(chat.json))
        for chat in chats
    )
    parsed_turns = [
        (chat.conv_id, message["role"], message["content"])
        for chat in chats
        for message in json.loads(chat.json)
    ]
    assert (
        parsed_turns
        == turns_df.orderBy("conv_id", "turn")
        .select("conv_id", "role", "text")
        .collect()
    )
