"""Format tool-use conversations as canonical JSON.

Tool results are hash-joined to their calls on call ID, regardless of their position in the conversation.
The calls in each message are topologically sorted, each followed by its result, and their arguments
are validated against the tools' JSON Schemas. Invalid records are reported rather than dropped.

Turns stay as separate rows until the final aggregation, which collects at most `max_messages`
messages per record, so a long conversation never has to fit in a single task.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sectorscope.llm.batches import map_slices, text_of
from sectorscope.llm.tool_calls import (
    Schemas,
    canonical_json,
    check_schema,
    prepare_calls,
)
from sectorscope.operators.frames import union_by_name
from sectorscope.operators.joins import broadcast_if_small, join_skewed
from sectorscope.operators.slices import number_rows
from sectorscope.scratch import materialize

MAX_MESSAGES = 1024
TOOL_CALLS_SCHEMA = (
    "array<struct<id:string,name:string,arguments:string,depends_on:array<string>>>"
)

_PREPARED_CALLS_SCHEMA = "array<struct<id:string,name:string,arguments:string,depends_on:array<string>,problems:array<string>>>"
_MESSAGE_FIELDS = ("role", "content", "call_id", "name", "arguments", "depends_on")
_CALL_KEY = ["call_id", "conversation"]
_LAST_TURN = 2**63 - 1


def format_chats(
    turns_df: DataFrame, schemas: Schemas, max_messages: int = MAX_MESSAGES
) -> DataFrame:
    """Return one row per conversation, or one per `part` for conversations longer than `max_messages`.

    `turns_df` requires `conv_id`, `turn`, `role` and `text`. Optional columns are `tool_calls` (see
    `TOOL_CALLS_SCHEMA`) and `tool_call_id`, which marks a tool result. Other columns are ignored. The output has
    `conv_id`, `part` (zero-based), `n_messages`, `n_calls`, `problems`, `valid` and `json` (an array of messages).

    Each entry in `problems` is a call ID and one of: `unknown_tool`, `malformed_arguments` (preserved as a
    string), `invalid_argument` with its path, `dependency_cycle`, `unmet_dependency` (on an unknown
    call or a later turn), `duplicate_call` (results attach to the first call), `missing_result`,
    `duplicate_result`, or `orphan_result` (left at its original turn). Null call IDs never match.

    Null text defaults to an empty string, null roles default to `unknown`, and null turn numbers sort last.
    Rows with a null `conv_id` form one conversation. Ties on turn number are broken by a content hash,
    and duplicate rows are preserved. Empty input produces empty output.
    """
    for schema in schemas.values():
        check_schema(schema)
    normalised_df = _normalise_turns(turns_df)
    calls_df = _extract_calls(normalised_df, schemas)
    is_result = F.col("call_id").isNotNull() | (F.col("role") == "tool")
    results_df = normalised_df.where(is_result).drop("tool_calls")
    call_index_df = materialize(_build_call_index(calls_df, results_df))
    tool_messages_df = union_by_name(
        [
            _validate_calls(calls_df, call_index_df),
            _position_results(results_df, call_index_df),
        ],
        allow_missing=True,
    )
    messages_df = union_by_name(
        [
            normalised_df.where(~is_result).drop("tool_calls"),
            materialize(tool_messages_df),
        ],
        allow_missing=True,
    )

    message_counts_df = normalised_df.groupBy("conversation").agg(
        F.sum(F.size("tool_calls") + 1).alias("messages")
    )
    long_conversations_df = materialize(
        message_counts_df.where(F.col("messages") > max_messages).select("conversation")
    )
    return _serialise_messages(
        _with_parts(messages_df, long_conversations_df, max_messages)
    )


def _normalise_turns(turns_df: DataFrame) -> DataFrame:
    """Fill in defaults and add the `place` sort key. `conv_id` is wrapped in a struct for null-safe joins."""
    optional_columns = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    with_defaults_df = turns_df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in optional_columns.items()
            if name not in turns_df.columns
        }
    )
    sort_key = F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        F.xxhash64("role", "text", "tool_calls", "tool_call_id").alias("tie"),
        F.lit(0).alias("step"),
    )
    return with_defaults_df.select(
        F.struct("conv_id").alias("conversation"),
        sort_key.alias("place"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        text_of("text").alias("content"),
        F.col("tool_call_id").cast("string").alias("call_id"),
        F.coalesce("tool_calls", F.array()).alias("tool_calls"),
    )


def _extract_calls(turns_df: DataFrame, schemas: Schemas) -> DataFrame:
    """Explode turns into one row per tool call. Calls get odd `step` values; even ones are reserved for results."""
    arrow_type = to_arrow_type(DataType.fromDDL(_PREPARED_CALLS_SCHEMA))

    def prepare_batch(messages: pa.Array) -> pa.Array:
        return pa.array(
            [prepare_calls(calls, schemas) for calls in messages.to_pylist()],
            arrow_type,
        )

    prepared_calls = map_slices(
        F.col("tool_calls"), prepare_batch, _PREPARED_CALLS_SCHEMA
    )
    call_turns_df = turns_df.where(F.size("tool_calls") > 0).withColumn(
        "calls", prepared_calls
    )
    return materialize(
        call_turns_df.select(
            "conversation", "place", F.posexplode("calls").alias("number", "call")
        )
    ).select(
        "conversation",
        F.col("place").withField("step", 2 * F.col("number") + 1).alias("place"),
        F.lit("tool_call").alias("role"),
        F.col("call.id").alias("call_id"),
        *(f"call.{field}" for field in ("name", "arguments", "depends_on", "problems")),
    )


def _build_call_index(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return one row per call key with its `first` call and its `calls` and `results` counts."""
    reference_dfs = [
        calls_df.select(*_CALL_KEY, F.struct("place", "name").alias("call")),
        results_df.select(*_CALL_KEY),
    ]
    counts = F.count("call").alias("calls"), F.count_if(F.isnull("call")).alias(
        "results"
    )
    return (
        union_by_name(reference_dfs, allow_missing=True)
        .groupBy(*_CALL_KEY)
        .agg(F.min("call").alias("first"), *counts)
    )


def _join_call_index(df: DataFrame, call_index_df: DataFrame) -> DataFrame:
    """Hash-join the call index. The build side has one narrow row per key, so duplicate IDs cause no fan-out."""
    return join_skewed(df, call_index_df.hint("shuffle_hash"), _CALL_KEY, "left")


def _validate_calls(calls_df: DataFrame, call_index_df: DataFrame) -> DataFrame:
    dependencies_df = _join_call_index(
        calls_df.select(
            "conversation", "place", F.explode("depends_on").alias("call_id")
        ),
        call_index_df,
    )
    unmet_df = dependencies_df.where(
        F.isnull("first") | (F.col("first.place.turn") > F.col("place.turn"))
    )
    blocked_calls_df = unmet_df.select(
        "conversation", "place", F.lit(True).alias("is_waiting")
    ).distinct()
    errors = _validation_errors(
        unmet_dependency=F.col("is_waiting"),
        duplicate_call=F.col("calls") > 1,
        missing_result=F.zeroifnull("results") == 0,
        duplicate_result=F.col("results") > 1,
    )
    joined_df = join_skewed(
        _join_call_index(calls_df, call_index_df),
        blocked_calls_df,
        ["conversation", "place"],
        "left",
    )
    return joined_df.withColumn("problems", F.concat("problems", errors)).select(
        *calls_df.columns
    )


def _position_results(results_df: DataFrame, call_index_df: DataFrame) -> DataFrame:
    position_after_call = F.col("first.place").withField(
        "step", F.col("first.place.step") + 1
    )
    return _join_call_index(results_df, call_index_df).select(
        "conversation",
        F.coalesce(position_after_call, "place").alias("place"),
        F.lit("tool").alias("role"),
        "content",
        "call_id",
        "first.name",
        _validation_errors(orphan_result=F.isnull("first")).alias("problems"),
    )


def _validation_errors(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _with_parts(
    messages_df: DataFrame, long_conversations_df: DataFrame, max_messages: int
) -> DataFrame:
    """Add the `part` column. Only messages in `long_conversations_df` need row numbers."""
    long_count = long_conversations_df.count()
    if not long_count:
        return messages_df.withColumn("part", F.lit(0))
    long_keys_df = broadcast_if_small(long_conversations_df, long_count)
    to_split_df = messages_df.join(
        long_keys_df, "conversation", "left_semi"
    ).withColumn("tie", F.xxhash64(*_MESSAGE_FIELDS))
    numbered_df = number_rows(to_split_df, ["conversation"], ["place", "tie"], "number")
    split_df = numbered_df.select(
        *messages_df.columns,
        F.floor((F.col("number") - 1) / max_messages).cast("int").alias("part"),
    )
    return (
        messages_df.join(long_keys_df, "conversation", "left_anti")
        .withColumn("part", F.lit(0))
        .unionByName(split_df)
    )


def _serialise_messages(messages_df: DataFrame) -> DataFrame:
    prefixed_errors = F.transform(
        "problems", lambda error: F.concat_ws(": ", "call_id", error)
    )
    message_errors = F.coalesce(prefixed_errors, F.array()).alias("found")
    entry = F.struct(
        "place",
        F.xxhash64(*_MESSAGE_FIELDS),
        F.struct(*_MESSAGE_FIELDS).alias("message"),
        message_errors,
    )
    parts_df = messages_df.groupBy("conversation", "part").agg(
        F.count("*").alias("n_messages"),
        F.count("arguments").alias("n_calls"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    errors = F.flatten("entries.found")
    return parts_df.select(
        "conversation.conv_id",
        "part",
        "n_messages",
        "n_calls",
        errors.alias("problems"),
        (F.size(errors) == 0).alias("valid"),
        map_slices(F.col("entries.message"), _as_json, "string").alias("json"),
    )


def _as_json(parts: pa.Array) -> pa.Array:
    def to_json_object(message: dict) -> dict:
        fields = {
            field: value for field, value in message.items() if value not in (None, [])
        }
        return (
            fields | {"arguments": json.loads(fields["arguments"])}
            if "arguments" in fields
            else fields
        )

    return pa.array(
        [
            canonical_json(list(map(to_json_object, messages)))
            for messages in parts.to_pylist()
        ],
        pa.string(),
    )
