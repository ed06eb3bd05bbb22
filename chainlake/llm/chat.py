"""Deduplicate cumulative snapshots in chat logs and render them for training, entirely in Spark SQL.

A chat service logs the whole conversation again with each new turn. A rolling hash over the turns identifies every
proper prefix of every conversation, and an anti-join on those hashes leaves the maximal conversations. Up to that
point the shuffles carry hashes instead of text. The text is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from chainlake.llm.prefix_sums import assign_range_partitions, with_prefix_sums
from chainlake.primitives.keyed import allow_skew_join
from chainlake.sources.scratch import materialize, materialize_lookup

_TURN_ORDER = ["lacks_number", "turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, text, `closing`. Defaults to ChatML.

    To prevent turn injection, opening and closing markers in the text get a backslash after their first character.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        role = replace(self._escaped(turn["role"]), lit(self.separator), lit(" "))
        return concat(lit(self.opening), role, lit(self.separator))

    def render(self, turn: Column) -> Column:
        return concat(self.header(turn), self._escaped(turn["text"]), lit(self.closing))

    def _escaped(self, text: Column) -> Column:
        for marker in filter(None, (self.opening.strip(), self.closing.strip())):
            text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return text


def format_conversations(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = 1024,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Render the conversations in a log (`conv_id`, `turn`, `role`, `text`), dropping prefixes of longer ones.

    Conversations are compared by role and text, ordered by `turn`. Among duplicates, the lowest `conv_id` is kept.
    Returns `conv_id`, `n_copies` (identical conversations, including this one), `first_turn`, `n_turns`, `text` and
    `trained_spans`: the 0-based `start` and `end` character offsets of each trained-role text and its closing marker.

    A conversation normally yields one row, with `first_turn` 0. A new row starts every `part_turns` turns or
    `part_bytes` of text, so that no task has to hold an unbounded conversation. A turn is never split.

    Null text is treated as empty and a null role as the template's `missing_role`. Rows with a null `conv_id` form one
    conversation, which sorts first. Null turn numbers sort last. Duplicate rows count once; distinct turns with the
    same number are all kept, ordered by hash. Other columns are ignored, and empty input yields empty output.
    """
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    turns_df = log_df.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("lacks_number"),
        coalesce("turn", lit(0)).alias("turn"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256).substr(1, 32)).alias(
            "digest"
        ),
        role.alias("role"),
        text.alias("text"),
    )
    positions_df = _assign_turn_positions(turns_df, part_turns, part_bytes)
    parts_df = positions_df.groupBy("conversation", "part").agg(
        F.min("position").alias("first_turn")
    )
    maximal_parts_df = parts_df.join(
        allow_skew_join(_maximal_conversations(positions_df)), "conversation"
    )

    turn_key = ["conversation", *_TURN_ORDER]
    overflow_df = materialize_lookup(
        positions_df.filter("part > 0").select(*turn_key, "part")
    )
    grouped_df = (
        turns_df.join(overflow_df, turn_key, "left")
        .groupBy("conversation", expr("coalesce(part, 0) AS part"))
        .agg(
            expr(
                "sort_array(collect_set(struct(lacks_number, turn, hex(digest), role, text))) AS turns"
            )
        )
    )
    return grouped_df.join(maximal_parts_df, ["conversation", "part"]).select(
        "conversation.conv_id",
        "n_copies",
        "first_turn",
        size("turns").alias("n_turns"),
        array_join(transform("turns", template.render), "").alias("text"),
        _training_spans(col("turns"), template).alias("trained_spans"),
    )


def _assign_turn_positions(
    turns_df: DataFrame, part_turns: int, part_bytes: int
) -> DataFrame:
    """Deduplicate turns, drop their text, and assign each a `position` and `part` within its conversation."""
    distinct_df = turns_df.select(
        "conversation", *_TURN_ORDER, octet_length("text").alias("size")
    ).distinct()
    partitioned_df = assign_range_partitions(distinct_df, "conversation", _TURN_ORDER)
    positions_df = with_prefix_sums(
        partitioned_df, "conversation", _TURN_ORDER, position=lit(1), offset=col("size")
    )
    return materialize(
        positions_df.withColumn(
            "part", expr(f"position DIV {part_turns} + offset DIV {part_bytes}")
        )
    )


def _maximal_conversations(positions_df: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a proper prefix of another, with their copy counts.

    The rolling hash is two sums of 64-bit hashes of (position, turn), so ranges of turns can be summed independently.
    """
    hash_terms = {
        name: xxhash64(lit(name), "position", "digest").cast("decimal(19, 0)")
        for name in ("high", "low")
    }
    hashed_df = with_prefix_sums(
        positions_df, "conversation", _TURN_ORDER, **hash_terms
    )
    prefixes_df = (
        hashed_df.filter("position > 0")
        .selectExpr("position AS length", *hash_terms)
        .distinct()
    )
    conversation_hashes_df = positions_df.groupBy("conversation").agg(
        count("*").alias("length"),
        *(F.sum(term).alias(name) for name, term in hash_terms.items()),
    )
    distinct_df = conversation_hashes_df.groupBy("length", *hash_terms).agg(
        F.min("conversation").alias("conversation"), count("*").alias("n_copies")
    )
    return distinct_df.join(prefixes_df, ["length", *hash_terms], "left_anti").select(
        "conversation", "n_copies"
    )


def _training_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start, end = (
            acc["length"] + length(render(turn))
            for render in (template.header, template.render)
        )
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    initial = expr(
        "named_struct('length', 0, 'spans', CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>))"
    )
    return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])
