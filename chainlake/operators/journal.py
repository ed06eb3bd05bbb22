"""Rebuild tables from the journal of write calls without replaying it sequentially.

A row's state depends only on its own saves and on a few calls that apply to its height: the last delete, the
last rollback and the first finalization after each save. Each of these is computed for all rows at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, min_by, struct

from chainlake.primitives.contraction import with_tree_roots
from chainlake.primitives.keyed import (
    first_by,
    semi_join,
    allow_skew_join,
    union_by_name,
)
from chainlake.primitives.quadrant import Points, min_cost_in_quadrant
from chainlake.primitives.ranges import MAX_POSITION
from chainlake.primitives.running import (
    RunningAggregate,
    find_hot_keys,
    join_as_of,
    with_running,
)
from chainlake.sources.schemas import TRANSFER_ADDRESSES, TRANSFER_COLUMNS, TRANSFER_KEY
from chainlake.sources.scratch import materialize

# Required arguments per operation. A call with a missing argument is a no-op.
REQUIRED_ARGUMENTS = {
    "save_block": ("height", "hash", "parent_hash", "block_time"),
    "save_transfer": (
        "height",
        "tx_hash",
        "log_index",
        "token_address",
        "from_address",
        "to_address",
        "value",
    ),
    "mark_processed": ("height",),
    "mark_reorged": ("height",),
    "mark_finalized": ("height",),
    "delete_above": ("height",),
}
TRUNCATION_OPS = ("mark_reorged", "delete_above")

_HEIGHT_KEY = ["height", "chain_id"]
_BLOCK_KEY = [*_HEIGHT_KEY, "hash"]
_FLAG_COLUMNS = (
    "(rollback.seq > last_save) IS NOT TRUE AS is_canonical",
    "IF(rollback.seq > last_save, rollback.called_at, NULL) AS reorg_detected_at",
)
_INCREMENTAL_FLAG_COLUMNS = (
    "is_canonical AND rollback IS NULL AS is_canonical",
    "IF(rollback IS NULL, reorg_detected_at, rollback.called_at) AS reorg_detected_at",
)
_INSERT_ONLY_COLUMNS = ("parent_hash", "block_time", "created_at")


def _has_arguments(op: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_ARGUMENTS[op])


def usable_calls(calls: DataFrame, *ops: str) -> DataFrame:
    """Return the calls to the given operations that have all required arguments."""
    return calls.filter(
        " OR ".join(f"op = '{op}' AND {_has_arguments(op)}" for op in ops)
    )


def incomplete_calls(calls: DataFrame) -> DataFrame:
    """Return the distinct calls to known operations that are missing a required argument."""
    return calls.filter(
        " OR ".join(
            f"op = '{op}' AND NOT ({_has_arguments(op)})" for op in REQUIRED_ARGUMENTS
        )
    ).distinct()


def replay_blocks(calls: DataFrame) -> DataFrame:
    """Build the block table that results from applying each chain's calls in `seq` order."""
    saves = usable_calls(calls, "save_block")
    distinct_saves = saves.select(
        *_BLOCK_KEY, "seq", "called_at", "parent_hash", "block_time"
    ).distinct()
    live_saves = _with_last_truncations(
        distinct_saves, _last_truncations(saves, calls)
    ).filter("survives")
    blocks = (
        _with_reaches_finality(live_saves, calls)
        .groupBy(*_BLOCK_KEY, "rollback")
        .agg(
            expr("min(seq) AS seq"),
            expr("max(seq) AS last_save"),
            expr(
                "min_by(struct(parent_hash, block_time, called_at AS created_at), seq) AS first_write"
            ),
            expr("bool_or(reaches_finality) AS is_final"),
        )
    )
    processed_calls = (
        usable_calls(calls, "mark_processed")
        .selectExpr(*_HEIGHT_KEY, "seq", "called_at AS processed_at")
        .distinct()
    )
    hot_keys = find_hot_keys(
        usable_calls(calls, "save_block", "mark_processed"), _HEIGHT_KEY
    )
    return join_as_of(
        blocks,
        processed_calls,
        _HEIGHT_KEY,
        "seq",
        "processed_at",
        forward=True,
        hot_keys=hot_keys,
    ).selectExpr(
        "chain_id",
        "hash",
        "height AS number",
        "first_write.*",
        "processed_at",
        *_FLAG_COLUMNS,
        "IF(is_final, 'FINALIZED', 'PENDING') AS status",
    )


def replay_transfers(calls: DataFrame) -> DataFrame:
    """Build the transfer table that results from applying each chain's calls in `seq` order."""
    saves = usable_calls(calls, "save_transfer").select(
        *TRANSFER_KEY, "seq", "height", *TRANSFER_ADDRESSES, "value"
    )
    truncations = materialize(_last_truncations(saves, calls))
    first_write = min_by(
        struct("seq", "height", *TRANSFER_ADDRESSES, "value"), "seq"
    ).alias("first_write")
    first_saves = saves.groupBy(*TRANSFER_KEY).agg(
        first_write, expr("max(seq) AS last_save")
    )

    # Most rows come from their key's first save. A column-pruned pass finds keys that were deleted and saved again.
    key_summaries = saves.groupBy(*TRANSFER_KEY).agg(
        expr("min(seq) AS seq"),
        expr("min_by(height, seq) AS height"),
        expr("max(seq) AS last_save"),
    )
    deleted_keys = _with_last_truncations(key_summaries, truncations).filter(
        "NOT survives AND last_save > seq"
    )
    deleted_key_saves = allow_skew_join(
        saves.join(
            allow_skew_join(deleted_keys.select(*TRANSFER_KEY, "last_save")),
            TRANSFER_KEY,
        )
    )
    reinserts = _final_inserts(deleted_key_saves, calls)

    inserts = first_saves.select(
        *TRANSFER_KEY, "first_write.*", "last_save"
    ).unionByName(reinserts)
    return (
        _with_last_truncations(inserts, truncations)
        .filter("survives")
        .selectExpr(
            "chain_id",
            "tx_hash",
            "log_index",
            "height AS block_number",
            *TRANSFER_ADDRESSES,
            "value",
            *_FLAG_COLUMNS,
        )
    )


def apply_calls_to_blocks(blocks: DataFrame, calls: DataFrame) -> DataFrame:
    """Incrementally apply new calls to replayed blocks. Equivalent to `replay_blocks` over the old and new calls."""
    processed_times = (
        usable_calls(calls, "mark_processed")
        .groupBy(*_HEIGHT_KEY)
        .agg(expr("min_by(called_at, seq) AS marked_at"))
    )
    existing = _with_applicable_calls(
        blocks.withColumnRenamed("number", "height"), calls
    ).join(processed_times, _HEIGHT_KEY, "left")
    is_finalized = "is_canonical AND finalized_at IS NOT NULL AND (rolled_back_at < finalized_at) IS NOT TRUE"
    retained = existing.filter("deleted_at IS NULL").selectExpr(
        "chain_id",
        "hash",
        "height AS number",
        *_INSERT_ONLY_COLUMNS,
        "coalesce(processed_at, marked_at) AS processed_at",
        *_INCREMENTAL_FLAG_COLUMNS,
        f"IF({is_finalized}, 'FINALIZED', status) AS status",
    )
    # A retained block that is saved again keeps its existing values and takes its flags from the new save.
    versions = retained.selectExpr("*", "0 AS age").unionByName(
        replay_blocks(calls).selectExpr("*", "1 AS age")
    )
    merged = versions.groupBy("chain_id", "hash", "number").agg(
        min_by(struct(*_INSERT_ONLY_COLUMNS, "processed_at"), "age").alias("first"),
        max_by(struct("is_canonical", "reorg_detected_at"), "age").alias("last"),
        expr("IF(bool_or(status = 'FINALIZED'), 'FINALIZED', 'PENDING') AS status"),
    )
    return merged.select("chain_id", "hash", "number", "first.*", "last.*", "status")


def apply_calls_to_transfers(transfers: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply new calls to replayed transfers, which must include every existing row whose key the calls save."""
    saves = usable_calls(calls, "save_transfer")
    existing = materialize(
        _with_applicable_calls(
            transfers.withColumn("height", col("block_number")), calls
        )
    )
    last_saves = saves.groupBy(*TRANSFER_KEY).agg(expr("max(seq) AS last_save"))
    retained = existing.filter("deleted_at IS NULL").join(
        last_saves, TRANSFER_KEY, "left"
    )
    not_resaved = retained.filter("last_save IS NULL").selectExpr(
        *TRANSFER_COLUMNS, *_INCREMENTAL_FLAG_COLUMNS
    )
    resaved = retained.filter("last_save IS NOT NULL").selectExpr(
        *TRANSFER_COLUMNS, *_FLAG_COLUMNS
    )

    # A save can only insert once the existing row with its key has been deleted.
    existing_keys = existing.selectExpr(
        *TRANSFER_KEY, f"coalesce(deleted_at, {MAX_POSITION}) AS held_until"
    )
    insertable = (
        saves.join(existing_keys, TRANSFER_KEY, "left")
        .filter("(seq <= held_until) IS NOT TRUE")
        .drop("held_until")
    )
    inserted = replay_transfers(
        materialize(insertable.unionByName(usable_calls(calls, *TRUNCATION_OPS)))
    )
    return not_resaved.unionByName(resaved).unionByName(inserted)


def canonical_periods(calls: DataFrame) -> DataFrame:
    """Return the periods in which each block was canonical. Saves ended by the same call share a period."""
    saves = (
        usable_calls(calls, "save_block")
        .select(*_BLOCK_KEY, "seq", "called_at")
        .distinct()
    )
    intervals = _with_next_truncation(
        saves,
        usable_calls(calls, *TRUNCATION_OPS),
        to_seq=col("seq"),
        valid_to=col("called_at"),
        ended_by=col("op"),
    )
    return (
        intervals.groupBy(*_BLOCK_KEY, "to_seq", "valid_to", "ended_by")
        .agg(expr("min(seq) AS from_seq"), expr("min_by(called_at, seq) AS valid_from"))
        .selectExpr(
            "chain_id",
            "hash",
            "height AS number",
            "from_seq",
            "valid_from",
            "to_seq",
            "valid_to",
            "ended_by",
        )
    )


def height_summary(blocks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Count blocks and transfers per chain and height, in total and by state."""
    rows = blocks.selectExpr(
        "chain_id",
        "number AS height",
        "true AS is_block",
        "is_canonical",
        "processed_at",
        "status",
    )
    rows = rows.unionByName(
        transfers.selectExpr(
            "chain_id", "block_number AS height", "false AS is_block", "is_canonical"
        ),
        allowMissingColumns=True,
    )
    return rows.groupBy("chain_id", "height").agg(
        expr("count_if(is_block) AS block_count"),
        expr("count_if(is_block AND is_canonical) AS canonical_blocks"),
        expr("count(processed_at) AS processed_blocks"),
        expr("count_if(status = 'FINALIZED') AS finalized_blocks"),
        expr("count_if(NOT is_block) AS transfer_count"),
        expr("count_if(NOT is_block AND is_canonical) AS canonical_transfers"),
    )


def _last_truncations(saves: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the `last_delete` seq and the last `rollback` for each saved height affected by a truncation."""
    heights = (
        saves.select(*_HEIGHT_KEY)
        .unionByName(
            usable_calls(calls, *TRUNCATION_OPS).select(
                *_HEIGHT_KEY, "op", "seq", "called_at"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*_HEIGHT_KEY)
        .agg(
            expr("max(IF(op = 'delete_above', seq, NULL)) AS delete_seq"),
            expr("max(IF(op = 'mark_reorged', seq, NULL)) AS rollback_seq"),
            expr("max_by(called_at, IF(op = 'mark_reorged', seq, NULL)) AS called_at"),
        )
    )
    rollback = "IF(rollback_seq IS NULL, NULL, struct(rollback_seq AS seq, called_at))"
    running_max = with_running(
        heights,
        ["chain_id"],
        ["height"],
        last_delete=RunningAggregate("max", "delete_seq", include_current=False),
        rollback=RunningAggregate("max", rollback, include_current=False),
    )
    return running_max.filter("last_delete IS NOT NULL OR rollback IS NOT NULL").select(
        *_HEIGHT_KEY, "last_delete", "rollback"
    )


def _with_applicable_calls(df: DataFrame, calls: DataFrame) -> DataFrame:
    """For rows that predate the calls, add the last `rollback` that applies to their `height`.

    Also adds `deleted_at`, `rolled_back_at` and `finalized_at`: the seq of the first applicable call of each type.
    """
    # Bitwise NOT reverses the order, so max(~seq) selects the earliest call.
    ops_by_column = {
        "deleted_at": "delete_above",
        "rolled_back_at": "mark_reorged",
        "finalized_at": "mark_finalized",
    }
    range_calls = usable_calls(calls, *ops_by_column.values()).select(
        *_HEIGHT_KEY, "op", "seq", "called_at"
    )
    heights = (
        union_by_name(df.select(*_HEIGHT_KEY), range_calls)
        .groupBy(*_HEIGHT_KEY)
        .agg(
            *(
                expr(f"max(IF(op = '{op}', ~seq, NULL)) AS {op}")
                for op in ops_by_column.values()
            ),
            expr(
                "max(IF(op = 'mark_reorged', struct(seq, called_at), NULL)) AS own_rollback"
            ),
        )
    )
    with_truncations = with_running(
        materialize(heights),
        ["chain_id"],
        ["height"],
        deleted_at=RunningAggregate("max", "delete_above", include_current=False),
        rolled_back_at=RunningAggregate("max", "mark_reorged", include_current=False),
        rollback=RunningAggregate("max", "own_rollback", include_current=False),
    )
    with_finalizations = with_running(
        with_truncations,
        ["chain_id"],
        ["height"],
        descending=True,
        finalized_at=RunningAggregate("max", "mark_finalized"),
    )
    return df.join(
        with_finalizations.selectExpr(
            *_HEIGHT_KEY, "rollback", *(f"~{name} AS {name}" for name in ops_by_column)
        ),
        _HEIGHT_KEY,
    )


def _with_last_truncations(saves: DataFrame, truncations: DataFrame) -> DataFrame:
    """Add `rollback` and `survives`, which is true if no later delete applies to the save's height."""
    return saves.join(truncations, _HEIGHT_KEY, "left").selectExpr(
        *saves.columns, "rollback", "(last_delete > seq) IS NOT TRUE AS survives"
    )


def _with_next_truncation(
    saves: DataFrame, truncations: DataFrame, **outputs: Column
) -> DataFrame:
    """Add the `outputs` columns from the first subsequent truncation below each save's height."""
    seq, height = col("seq"), col("height")
    return min_cost_in_quadrant(
        Points(saves, seq, height),
        Points(truncations, seq, height),
        ["chain_id"],
        seq,
        **outputs,
    )


def _with_reaches_finality(saves: DataFrame, calls: DataFrame) -> DataFrame:
    """Add `reaches_finality`, which is true if, after the save, the block is finalized before any rollback."""
    # Rollbacks apply to higher blocks and finalizations to lower ones, so finalization heights are inverted.
    seq = col("seq")
    saves_by_op = saves.selectExpr(
        "*", "explode(array('mark_reorged', 'mark_finalized')) AS op"
    )
    query_points = Points(
        saves_by_op.filter("op = 'mark_finalized' OR rollback.seq > seq"),
        seq,
        expr("IF(op = 'mark_reorged', height, ~height + 1)"),
    )
    call_points = Points(
        usable_calls(calls, "mark_reorged", "mark_finalized"),
        seq,
        expr("IF(op = 'mark_reorged', height, ~height)"),
    )
    next_calls = min_cost_in_quadrant(
        query_points, call_points, ["chain_id", "op"], seq, next_seq=seq
    )
    return next_calls.groupBy(*saves.columns).agg(
        expr("min_by(op = 'mark_finalized', next_seq) IS TRUE AS reaches_finality")
    )


def _final_inserts(saves: DataFrame, calls: DataFrame) -> DataFrame:
    """For each deleted key, return the last save that inserted a row instead of matching an existing one.

    A row keeps the height it was inserted with, which determines the delete that removes it. Each save therefore
    links to the first save after its delete, and following the links from the first save gives the last insert.
    Keys with few saves use an array fold; hot keys use tree contraction.
    """
    with_deletes = materialize(
        _with_next_truncation(
            saves.distinct(), usable_calls(calls, "delete_above"), deleted_at=col("seq")
        )
    )
    hot_keys = find_hot_keys(with_deletes, TRANSFER_KEY)
    last_insert_expr = "aggregate(saves, saves[0], (held, save) -> IF(save.seq > held.deleted_at, save, held)).seq AS seq"
    insert_seqs = (
        with_deletes.join(hot_keys, TRANSFER_KEY, "left_anti")
        .groupBy(*TRANSFER_KEY)
        .agg(expr("sort_array(collect_list(struct(seq, deleted_at))) AS saves"))
        .selectExpr(last_insert_expr)
    )
    if not hot_keys.isEmpty():
        insert_seqs = insert_seqs.union(
            _final_inserts_for_hot_keys(semi_join(with_deletes, hot_keys, TRANSFER_KEY))
        )
    return with_deletes.join(insert_seqs, "seq", "left_semi").select(*saves.columns)


def _final_inserts_for_hot_keys(saves: DataFrame) -> DataFrame:
    """Find the last insert's seq by tree contraction, for keys with too many saves for one task."""
    next_saves = saves.selectExpr(*TRANSFER_KEY, "seq AS deleted_at", "seq AS next_seq")
    deletions = saves.withColumn(
        "deleted_at", coalesce("deleted_at", lit(MAX_POSITION))
    )
    linked = join_as_of(
        deletions, next_saves, TRANSFER_KEY, "deleted_at", "next_seq", forward=True
    )
    nodes = linked.selectExpr(
        *TRANSFER_KEY,
        "seq",
        "string(seq) AS node",
        "coalesce(string(next_seq), concat('after ', seq)) AS parent",
    )
    paths = with_tree_roots(nodes, [*TRANSFER_KEY, "seq"]).selectExpr(
        *TRANSFER_KEY, "seq", "bigint(root) AS last_seq"
    )
    return first_by(paths, TRANSFER_KEY, "seq").selectExpr("last_seq AS seq")
