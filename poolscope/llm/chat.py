"""Convert conversations with any number of speakers into training samples using only Spark built-in functions.

Each conversation is rendered in ChatML once per participant. That speaker becomes the assistant, the others become
named users, and the loss mask covers only assistant messages, so every turn is trained on exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode_outer,
    inline,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from poolscope.llm.columns import let, text_of
from poolscope.operators.joins import lookup_join
from poolscope.operators.ranking import number_rows
from poolscope.session import stage

SYSTEM = "system"
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", max_turns: int = 512
) -> DataFrame:
    """Render one training sample per ``conv_id``, ``part`` and ``perspective``.

    Reads ``conv_id``, ``turn``, ``text`` and the speaker column; other columns are ignored.

    In the output, ``text`` is the rendered ChatML. ``messages`` lists each message's ``turn``, ``role``, ``name``,
    and the ``start`` and ``end`` offsets of its content plus end token (in code points, end exclusive).
    ``loss_mask`` holds the spans of the assistant messages. Conversations longer than ``max_turns`` are split into
    parts numbered from 0, and each part is rendered for its own participants.

    The ``system`` speaker keeps that role, and a null speaker becomes an unnamed user; neither is a participant.
    A part with no participants is rendered once, with a null perspective and an empty mask. Rows are deduplicated.
    Ties on turn number are broken by speaker and then by text hash, and null turn numbers sort last. Null ids are
    grouped into one conversation. Special tokens in texts and names are escaped to prevent message injection.
    Null texts become empty messages, and long texts are never truncated. Empty input produces an empty result.
    """
    if max_turns < 1:
        raise ValueError(f"A part must hold at least one turn, not {max_turns}.")
    text = text_of("text")
    name = col(speaker_col).cast("string")
    sort_key = struct(
        isnull("turn").alias("is_last"),
        "turn",
        name.alias("speaker"),
        xxhash64(text).alias("hash"),
    )
    keyed_df = turns_df.select(
        struct("conv_id"), sort_key, _escape_special_tokens(text)
    ).toDF("conversation", "place", "content")
    parts_df = (
        keyed_df.join(
            _assign_overflow_parts(keyed_df, max_turns),
            ["conversation", "place"],
            "left",
        )
        .groupBy("conversation.conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(sort_array(collect_set(struct("place.*", "content"))).alias("turns"))
    )
    participants = array_distinct(
        F.filter(col("turns.speaker"), lambda name: name != SYSTEM)
    )
    exploded_df = parts_df.select("*", explode_outer(participants).alias("perspective"))
    messages = transform("turns", lambda turn: _build_message(turn, col("perspective")))
    return exploded_df.select(
        "conv_id", "part", "perspective", inline(array(let(messages, _render_messages)))
    )


def _assign_overflow_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Assign a ``part`` to each turn after the first ``max_turns``. Only long conversations are ranked, in slices."""
    oversized_df = (
        df.groupBy("conversation").count().where(col("count") > max_turns).drop("count")
    )
    turn_keys_df = lookup_join(
        df.select("conversation", "place"),
        stage(oversized_df, "long"),
        ["conversation"],
    ).distinct()
    overflow_df = number_rows(
        turn_keys_df, ["conversation"], ["place"], "number"
    ).where(col("number") > max_turns)
    return stage(
        overflow_df.selectExpr(
            "conversation", "place", f"(number - 1) div {max_turns} AS part"
        ),
        "parts",
    )


def _escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def _build_message(turn: Column, perspective: Column) -> Column:
    role = (
        when(turn["speaker"] == SYSTEM, SYSTEM)
        .when(turn["speaker"] == perspective, "assistant")
        .otherwise("user")
    )
    name = when(role == "user", turn["speaker"])
    label = concat_ws(
        " name=", role, regexp_replace(_escape_special_tokens(name), r"\s+", "_")
    )
    return struct(
        turn["turn"].alias("turn"),
        role.alias("role"),
        name.alias("name"),
        concat(lit(MESSAGE_START), label, lit("\n")).alias("header"),
        concat(turn["content"], lit(MESSAGE_END)).alias("body"),
    )


def _render_messages(messages: Column) -> Column:
    def append_end_offset(offsets: Column, message: Column) -> Column:
        length = F.length(message["header"]) + F.length(message["body"]) + 1
        return array_append(offsets, element_at(offsets, -1) + length)

    def build_spans(offsets: Column) -> Column:
        def build_span(message: Column, index: Column) -> Column:
            end = offsets[index + 1] - 1
            span = message.withField(
                "start", end - F.length(message["body"])
            ).withField("end", end)
            return span.dropFields("header", "body")

        return transform(messages, build_span)

    def build_sample(spans: Column) -> Column:
        lines = transform(
            messages,
            lambda message: concat(message["header"], message["body"], lit("\n")),
        )
        assistant_spans = F.filter(spans, lambda span: span["role"] == "assistant")
        mask = transform(
            assistant_spans, lambda span: span.dropFields("turn", "role", "name")
        )
        return struct(
            array_join(lines, "").alias("text"),
            spans.alias("messages"),
            mask.alias("loss_mask"),
        )

    return let(
        let(aggregate(messages, array(lit(0)), append_end_offset), build_spans),
        build_sample,
    )
