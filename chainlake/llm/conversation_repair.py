"""Repair the structure of chat logs at minimum cost, with an audit trail of every edit.

Spark groups the turns of each conversation, and `repair_search` finds a provably optimal repair. A conversation too
long for one row is split into parts, each searched independently for every pair of entry and exit grammar states.
These small transition tables determine the states on the globally optimal path, so splitting does not change the
result. They are combined by tree aggregation, which bounds the number of tables a task has to hold.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    rand,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chainlake.llm.prefix_sums import assign_range_partitions, with_prefix_sums
from chainlake.llm.repair_search import (
    START,
    STATES,
    EditCosts,
    Repair,
    TurnFeatures,
    cheapest_repair,
    expected_role,
    state_after,
)
from chainlake.primitives.keyed import allow_skew_join
from chainlake.sources.scratch import materialize, materialize_lookup

# Tree aggregation fan-in: the route through a split conversation is computed for this many parts at a time.
PARTS_PER_STRETCH = 256

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_MAX_GAPS = 2**63 - 1
# Most conversations are short and share a few feature sequences, so each task caches this many search results.
_SEARCH_CACHE_SIZE = 1024

_TURN_ORDER = ["turn", "role", "text"]
_TRANSITIONS_SCHEMA = "ARRAY<STRUCT<entry: INT, exit: INT, cost: BIGINT, rank: INT>>"
_ROUTE_SCHEMA = "ARRAY<STRUCT<entry: INT, exit: INT>>"
_REPAIR_SCHEMA = """gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, audit STRING,
    turns ARRAY<STRUCT<role: STRING, text: STRING>>"""
_DEFAULT_ROUTE_COLUMNS = [
    "CAST(NULL AS STRUCT<turn: BIGINT, role: STRING>) AS previous",
    f"{START} AS entry",
    "int(NULL) AS exit",
]

Search = Callable[[tuple[TurnFeatures, ...], int, int | None], Repair | None]


def repair_conversations(
    log_df: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    part_turns: int = 256,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Repair each conversation in a log (`conv_id`, `turn`, `role`, `text`) so that user and assistant alternate.

    Roles are identified by their first letter. A turn's fault is the first that applies: *blank*; *duplicate* (same
    role and text as an earlier turn); *truncated* (no sentence-ending punctuation). Blank and duplicate turns are
    always deleted. Cost ties are broken by the lexicographically smallest audit string.

    Returns `conv_id`, `part`, `n_parts`, the counts of missing turn numbers (`gaps`), of the three faults and of
    `illegal` adjacent role pairs, and the repair's `cost`, `audit` and `turns` (`role`, `text`). A conversation yields
    one row unless it exceeds `part_turns` turns or `part_bytes` of text. In that case, sum the counts of its rows and
    concatenate their audits and turns in `part` order. A turn's text is never split, regardless of length.

    A null role or text is treated as a single space, and rows with a null `conv_id` form one conversation. Null turn
    numbers sort first and ties are ordered by role and text, so a repeated row counts as a duplicate. Other columns
    are ignored regardless of name, and empty input yields empty output.
    """
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError("edits must cost at least 1, and a truncated turn at least 0")
    role, text = (
        make_valid_utf8(coalesce(name, lit(" "))).alias(name)
        for name in ("role", "text")
    )
    turns_df = log_df.select(
        struct("conv_id").alias("conversation"), col("turn").cast("long"), role, text
    )
    sizes_df = turns_df.groupBy("conversation").agg(
        count("*").alias("turns"), F.sum(octet_length("text")).alias("bytes")
    )
    oversized_df = materialize_lookup(
        sizes_df.where(f"turns > {part_turns} OR bytes > {part_bytes}").select(
            "conversation"
        )
    )

    parts_df = _group_whole_conversations(
        turns_df.join(oversized_df, "conversation", "left_anti")
    )
    if not oversized_df.isEmpty():
        split_df = _split_conversations(
            turns_df.join(oversized_df, "conversation", "left_semi"),
            part_turns,
            part_bytes,
        )
        parts_df = parts_df.unionByName(
            split_df.join(
                _compute_routes(_summarize_parts(split_df, costs), costs),
                ["conversation", "part"],
            )
        )
    repair = _make_search_udf(_repair_part, _REPAIR_SCHEMA, costs)(
        "turns", "previous", "entry", "exit"
    )
    return parts_df.withColumn("repair", repair).select(
        "conversation.conv_id", "part", "n_parts", "repair.*"
    )


def build_repair_reports(repaired_df: DataFrame) -> DataFrame:
    """Return one row per repaired conversation: its counts, `cost`, `audit` and the SHA-256 of its `role:text` lines.

    The hash must be computed sequentially, so the parts of a long conversation are streamed through it in order.
    """
    metric_cols = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    rendered_df = repaired_df.withColumn(
        "lines",
        expr(r"array_join(transform(turns, t -> t.role || ':' || t.text), '\n')"),
    )
    single_part_df = rendered_df.where("n_parts = 1").selectExpr(
        "conv_id", *metric_cols, "audit", "sha2(lines, 256) repaired_sha256"
    )
    schema = pa.schema(to_arrow_type(single_part_df.schema))

    def aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conversation_parts in groupby(parts, itemgetter("conv_id")):
            totals, audits, digest, separator = (
                dict.fromkeys(metric_cols, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for part in conversation_parts:
                totals = {
                    name: min(total + part[name], _MAX_GAPS)
                    for name, total in totals.items()
                }
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update((separator + part["lines"]).encode())
                    separator = "\n"
            report = totals | {
                "conv_id": conv_id,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([report], schema)

    multi_part_df = rendered_df.where("n_parts > 1").select(
        "conv_id", "part", *metric_cols, "audit", "lines"
    )
    sorted_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part_df.unionByName(
        sorted_df.mapInArrow(aggregate_parts, single_part_df.schema)
    )


def _group_turns(turns: DataFrame, *key: str) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER, "is_in_earlier_part")))
    return turns.groupBy("conversation", *key).agg(sorted_turns.alias("turns"))


def _group_whole_conversations(turns: DataFrame) -> DataFrame:
    grouped_df = _group_turns(turns.withColumn("is_in_earlier_part", lit(False)))
    return grouped_df.selectExpr(
        "*", "0L AS part", "1 AS n_parts", *_DEFAULT_ROUTE_COLUMNS
    )


def _split_conversations(
    turns: DataFrame, part_turns: int, part_bytes: int
) -> DataFrame:
    """Split conversations into parts of bounded size, flagging turns whose role and text occur in an earlier part."""
    # Salt to spread duplicate turns across range partitions. Materialize, as a task retry could produce other salts.
    salted_df = materialize(turns.withColumn("copy", rand(0)))
    partitioned_df = assign_range_partitions(
        salted_df, "conversation", [*_TURN_ORDER, "copy"]
    )
    positions_df = with_prefix_sums(
        partitioned_df,
        "conversation",
        _TURN_ORDER,
        place=lit(1),
        offset=octet_length("text"),
    )
    positions_df = positions_df.withColumn(
        "part", expr(f"place DIV {part_turns} + offset DIV {part_bytes}")
    )
    join_keys = ["conversation", "role", "text"]
    first_parts_df = allow_skew_join(
        positions_df.groupBy(*join_keys).agg(F.min("part").alias("first_part"))
    )
    flagged_df = positions_df.join(first_parts_df, join_keys).withColumn(
        "is_in_earlier_part", expr("first_part < part")
    )
    return materialize(_group_turns(flagged_df, "part"))


def _summarize_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Reduce each part to what route selection needs: its `last` turn and its state transitions (`crossings`)."""
    return parts.select(
        "conversation",
        "part",
        lit(1).alias("size"),
        expr(
            "struct(element_at(turns, -1).turn AS turn, left(element_at(turns, -1).role, 1) AS role) AS last"
        ),
        _make_search_udf(_compute_transitions, _TRANSITIONS_SCHEMA, costs)(
            "turns"
        ).alias("crossings"),
    )


def _compute_routes(summaries_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each part's `entry` and `exit` states in its conversation's optimal repair, and the `previous` turn.

    Consecutive parts are grouped into segments (`stretch`), each summarized like a single part. The route through the
    segments is computed first, recursively, and fixes the entry and exit states for routing each segment's parts.
    """
    sorted_summaries = expr(
        "sort_array(collect_list(struct(part, last, crossings))) AS outlines"
    )
    segments_df = summaries_df.groupBy(
        "conversation", expr(f"part DIV {PARTS_PER_STRETCH} AS stretch")
    )
    segments_df = materialize(
        segments_df.agg(sorted_summaries, expr("int(sum(size)) AS size"))
    )
    segments_df = segments_df.withColumnRenamed("stretch", "part")
    if segments_df.where("part > 0").isEmpty():
        segment_states_df = segments_df.selectExpr(
            "*", "size AS n_parts", *_DEFAULT_ROUTE_COLUMNS
        )
    else:
        segment_summaries_df = segments_df.withColumns(
            {
                "last": expr("element_at(outlines, -1).last"),
                "crossings": _make_search_udf(
                    _compose_transitions, _TRANSITIONS_SCHEMA, costs
                )("outlines.crossings"),
            }
        )
        segment_states_df = segments_df.join(
            _compute_routes(segment_summaries_df.drop("outlines"), costs),
            ["conversation", "part"],
        )
    steps = "transform(route, (s, i) -> (outlines[i].part, coalesce(get(outlines, i - 1).last, previous), s))"
    return (
        segment_states_df.withColumn(
            "route",
            _make_search_udf(_find_best_route, _ROUTE_SCHEMA, costs)(
                "outlines.crossings", "entry", "exit"
            ),
        )
        .selectExpr("conversation", "n_parts", f"{steps} AS steps")
        .selectExpr(
            "conversation", "n_parts", "inline(steps) AS (part, previous, states)"
        )
        .select("conversation", "part", "n_parts", "previous", "states.*")
    )


def _make_search_udf(
    function: Callable, result: str, costs: EditCosts
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `function` with a cached search function and each row's values."""
    result_type = to_arrow_type(DataType.fromDDL(result))

    @arrow_udf(result)
    def search_repairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = lru_cache(_SEARCH_CACHE_SIZE)(partial(cheapest_repair, costs=costs))
        for batch in batches:
            yield pa.array(
                [function(search, *row.as_py().values()) for row in batch], result_type
            )

    return lambda *columns: search_repairs(struct(*columns))


def _detect_faults(turns: list[dict]) -> Iterator[str | None]:
    seen = set()
    for turn in turns:
        text = turn["text"].rstrip(_WHITE_SPACE)
        dedup_key = (turn["role"], turn["text"])
        if not text:
            yield "blank"
        elif dedup_key in seen or turn["is_in_earlier_part"]:
            yield "duplicate"
        else:
            yield None if text.endswith(_SENTENCE_ENDS) else "truncated"
        seen.add(dedup_key)


def _extract_turn_features(
    turns: list[dict], faults: list[str | None]
) -> tuple[TurnFeatures, ...]:
    return tuple(
        TurnFeatures(
            turn["role"][:1], fault in ("blank", "duplicate"), fault == "truncated"
        )
        for turn, fault in zip(turns, faults)
    )


def _compute_transitions(search: Search, turns: list[dict]) -> list[dict]:
    """Compute a part's repair cost and audit rank per entry and exit state. A null exit ends the conversation."""
    features = _extract_turn_features(turns, list(_detect_faults(turns)))
    transitions = [
        (repair.audit, {"entry": entry, "exit": goal, "cost": repair.cost})
        for entry in STATES
        for goal in (*STATES, None)
        if (repair := search(features, entry, goal))
    ]
    return _rank_transitions(transitions)


def _compose_transitions(search: Search, parts: list[list[dict]]) -> list[dict]:
    """Compose the `_compute_transitions` results of consecutive parts. Audits are ordered by their per-part ranks."""
    transitions = [
        (
            [step["rank"] for step in route],
            {"entry": entry, "exit": goal, "cost": sum(step["cost"] for step in route)},
        )
        for entry in STATES
        for goal in (*STATES, None)
        if (route := _find_best_route(search, parts, entry, goal))
    ]
    return _rank_transitions(transitions)


def _rank_transitions(found: list[tuple[str | list[int], dict]]) -> list[dict]:
    return [
        transition | {"rank": rank}
        for rank, (_, transition) in enumerate(sorted(found, key=itemgetter(0)))
    ]


def _find_best_route(
    _: Search, parts: list[list[dict]], entry: int, goal: int | None
) -> list[dict]:
    """Return the cheapest route from `entry` to `goal` as one transition per part, or an empty list if none exists.

    Each part's audit ends with its last turn, so ties are broken by the earliest part.
    """
    cost_to_goal, best_by_part = {goal: 0}, []
    for transitions in reversed(parts):
        candidates = [
            step | {"total": step["cost"] + cost_to_goal[step["exit"]]}
            for step in transitions
            if step["exit"] in cost_to_goal
        ]
        best = {
            step["entry"]: step
            for step in sorted(
                candidates, key=itemgetter("total", "rank"), reverse=True
            )
        }
        cost_to_goal = {state: step["total"] for state, step in best.items()}
        best_by_part.append(best)
    if entry not in cost_to_goal:
        return []
    route = []
    for best in reversed(best_by_part):
        route.append(best[route[-1]["exit"] if route else entry])
    return route


def _repair_part(
    search: Search,
    turns: list[dict],
    previous: dict | None,
    entry: int,
    goal: int | None,
) -> dict:
    faults = list(_detect_faults(turns))
    context = [previous, *turns] if previous else turns
    repair = search(_extract_turn_features(turns, faults), entry, goal)
    turn_numbers = {turn["turn"] for turn in context} - {None}
    role_pairs = (
        first["role"][:1] + second["role"][:1] for first, second in pairwise(context)
    )
    return {
        "gaps": (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), _MAX_GAPS
            )
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        **repair._asdict(),
        "turns": list(_apply_edits(turns, repair.audit, entry)),
    }


def _apply_edits(turns: list[dict], audit: str, state: int) -> Iterator[dict]:
    remaining = iter(turns)
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(remaining)
        if edit != "D":
            role = turn["role"] if edit == "K" else expected_role(state)
            yield {"role": role, "text": turn["text"]}
            state = state_after(role)
