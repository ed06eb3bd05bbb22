"""Detect chain reorganizations in the header feed and measure their depth and impact on transfers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, shiftright

from chainlake.functions import amounts
from chainlake.operators.headers import (
    current_hashes,
    deduplicate_fetches,
    lowercase_hashes,
    with_is_winning,
    with_previous_fetch,
)
from chainlake.operators.indexer import DEEP_REORG_DEPTH, MAX_REORG_DEPTH
from chainlake.operators.tokens import with_amount
from chainlake.primitives.keyed import cogroup, semi_join, allow_skew_join
from chainlake.primitives.running import (
    RunningAggregate,
    find_hot_keys,
    join_as_of,
    with_running,
)
from chainlake.sources.schemas import BLOCK_KEY, HEIGHT_KEY, TRANSFER_KEY
from chainlake.sources.scratch import materialize, materialize_lookup, pin

CANDIDATE_DEPTHS = (0, 1, 2, 3, 6, 12, 64)

# Each task processes the mismatches in one tile of 8,192 heights by 262,144 consecutive fetches.
_HEIGHT_TILE_BITS = 13
SEQ_TILE_BITS = 18


def parent_mismatches(headers: DataFrame) -> DataFrame:
    """Return fetches whose parent hash differs from the hash known at the previous height as of that fetch."""
    fetches = deduplicate_fetches(headers)
    children = fetches.selectExpr("*", "number - 1 AS height")
    parents = fetches.selectExpr(
        "chain_id", "number AS height", "seq", "struct(hash, seq) AS known"
    )
    join_keys = ["height", "chain_id"]
    hot_keys = find_hot_keys(
        headers.selectExpr("explode(array(number - 1, number)) AS height", "chain_id"),
        join_keys,
    )
    return (
        join_as_of(children, parents, join_keys, "seq", "known", hot_keys=hot_keys)
        .filter("known.hash != parent_hash")
        .selectExpr(
            "seq",
            "chain_id",
            "number",
            "hash",
            "parent_hash",
            "known.hash AS known_hash",
            "known.seq AS known_seq",
        )
    )


def reorg_depths(headers: DataFrame) -> DataFrame:
    """Return the depth and common ancestor of each parent mismatch, relative to the chain known at that time.

    The search depth is bounded, so a height tile needs only its own history plus a margin of lower heights.
    Outside its own `seq` range, it needs only the first and last fetch of each block.
    """
    tile_keys = ["chain_id", "height_tile", "seq_tile"]
    mismatches = materialize(
        parent_mismatches(headers).selectExpr(
            "seq",
            "chain_id",
            "number",
            "parent_hash",
            f"shiftright(number, {_HEIGHT_TILE_BITS}) AS height_tile",
            f"shiftright(seq, {SEQ_TILE_BITS}) AS seq_tile",
        )
    )
    first_tile, last_tile = (
        f"shiftright(number + {n}, {_HEIGHT_TILE_BITS})"
        for n in (1, MAX_REORG_DEPTH + 1)
    )
    tiles = pin(
        mismatches.groupBy(*tile_keys).agg(
            expr("min(number) AS lowest"), expr("max(number) AS highest")
        )
    )
    history = (
        deduplicate_fetches(headers)
        .selectExpr("*", "false AS is_summary")
        .unionByName(
            _first_and_last_fetches(headers).selectExpr("*", "true AS is_summary")
        )
        .withColumn(
            "height_tile", expr(f"explode(sequence({first_tile}, {last_tile}))")
        )
        .join(tiles, ["height_tile", "chain_id"])
        .filter(f"number BETWEEN lowest - {MAX_REORG_DEPTH + 1} AND highest")
        .filter(f"is_summary = (shiftright(seq, {SEQ_TILE_BITS}) != seq_tile)")
    )
    cogrouped = cogroup(mismatches, history, tile_keys)
    return cogrouped.applyInArrow(
        _find_fork_points, "seq BIGINT, chain_id BIGINT, number BIGINT, depth BIGINT"
    ).selectExpr(
        "seq",
        "chain_id",
        "number",
        "number - depth AS ancestor",
        "depth",
        f"depth > {DEEP_REORG_DEPTH} AS is_deep",
    )


def _first_and_last_fetches(headers: DataFrame) -> DataFrame:
    """Return the first and last fetch of each block in each `seq` tile.

    The first defines the block's parent, and the last may leave it as the latest known block at its height.
    The ancestor search cannot reach a block that no header references, so all such blocks at a height are merged.
    """
    headers = lowercase_hashes(headers)
    parent_refs = headers.selectExpr(
        "number - 1 AS number", "chain_id", "parent_hash AS hash", "true AS is_linked"
    )
    return (
        allow_skew_join(
            headers.join(allow_skew_join(parent_refs.distinct()), BLOCK_KEY, "left")
        )
        .withColumn("hash", expr("IF(is_linked, hash, 'unlinked')"))
        .groupBy(*BLOCK_KEY, shiftright("seq", SEQ_TILE_BITS))
        .agg(
            expr("array_distinct(array(min(seq), max(seq))) AS seqs"),
            expr("min_by(parent_hash, seq) AS parent_hash"),
        )
        .selectExpr(*BLOCK_KEY, "parent_hash", "explode(seqs) AS seq")
    )


def _find_fork_points(mismatches: pa.Table, history: pa.Table) -> pa.Table:
    """Run a vectorized common ancestor search for all mismatches in a tile, one height per iteration."""
    history = history.sort_by([("number", "ascending"), ("seq", "ascending")])
    hashes = history["hash"].unique()

    def encode_hashes(column: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(column, value_set=hashes).fill_null(len(hashes)).to_numpy()

    # Pack a height and a small index into one integer key, so that pairs can be looked up by binary search.
    stride = len(history) + 1
    min_height = history["number"][0].as_py()
    height_offsets = (history["number"].to_numpy() - min_height) * stride
    hash_codes = encode_hashes(history["hash"])
    parent_codes = encode_hashes(history["parent_hash"])
    seqs = np.sort(history["seq"].to_numpy())
    seq_keys = height_offsets + np.searchsorted(seqs, history["seq"].to_numpy())
    hash_keys, first_fetch_idx = np.unique(
        height_offsets + hash_codes, return_index=True
    )

    depths = np.zeros(len(mismatches), np.int64)
    active_idx = np.arange(len(mismatches))
    start_offsets = (mismatches["number"].to_numpy() - min_height) * stride
    seq_ranks = np.searchsorted(seqs, mismatches["seq"].to_numpy())
    ancestor_codes = encode_hashes(mismatches["parent_hash"])
    for depth in range(1, MAX_REORG_DEPTH + 2):
        offsets = start_offsets[active_idx] - depth * stride
        known_idx = np.searchsorted(seq_keys, offsets + seq_ranks[active_idx]) - 1
        is_known = (known_idx >= 0) & (height_offsets[known_idx] == offsets)
        is_match = is_known & (hash_codes[known_idx] == ancestor_codes)
        depths[active_idx[is_match]] = depth
        block_idx = (
            np.searchsorted(hash_keys, offsets + ancestor_codes, side="right") - 1
        )
        should_continue = (
            is_known & ~is_match & (hash_keys[block_idx] == offsets + ancestor_codes)
        )
        active_idx = active_idx[should_continue]
        ancestor_codes = parent_codes[first_fetch_idx[block_idx[should_continue]]]
        if not len(active_idx):
            break
    return mismatches.select(["seq", "chain_id", "number"]).append_column(
        "depth", pa.array(depths, mask=depths == 0)
    )


def replacement_risk(
    headers: DataFrame, depths: tuple[int, ...] = CANDIDATE_DEPTHS
) -> DataFrame:
    """Count, per chain and candidate depth, the blocks replaced after at least that many confirmations."""
    fetches = deduplicate_fetches(headers)
    hot_keys = find_hot_keys(headers, HEIGHT_KEY)
    replacement_seqs = (
        with_previous_fetch(fetches, hot_keys)
        .filter("hash != previous_hash")
        .select("seq")
    )
    tips = with_running(
        fetches,
        ["chain_id"],
        ["seq"],
        tip=RunningAggregate("max", "number", include_current=False),
    )
    map_entries = ", ".join(
        f"{depth}, count_if(tip - number >= {depth})" for depth in depths
    )
    counts = (
        tips.join(replacement_seqs, "seq", "left_semi")
        .groupBy("chain_id")
        .agg(expr(f"map({map_entries}) AS by_depth"))
    )
    return (
        headers.groupBy("chain_id")
        .agg(expr("count(DISTINCT number) AS height_count"))
        .join(counts, "chain_id", "left")
        .withColumn("depth", explode(lit(list(depths))))
        .selectExpr(
            "chain_id",
            "depth",
            "coalesce(by_depth[depth], 0) AS replacements",
            "height_count",
            "replacements / height_count AS replacement_rate",
        )
    )


def classify_reorged_transfers(
    decoded_transfers: DataFrame, headers: DataFrame
) -> DataFrame:
    """Classify each transfer in an orphaned block by its closest match on the winning branch.

    The `fate` is 'kept' if the transfer is at the same height, 'moved' if it is at another height, 'renumbered'
    if only its transaction matches, and 'dropped' otherwise.
    """
    tx_key = ["tx_hash", "chain_id"]
    position_key = [*TRANSFER_KEY, "block_number"]
    logs = decoded_transfers.select(*position_key, "block_hash")
    hash_lookup = materialize_lookup(current_hashes(headers))
    orphaned = materialize(
        with_is_winning(logs, hash_lookup)
        .filter("NOT is_winning")
        .drop("is_winning")
        .distinct()
    )
    candidates = with_is_winning(semi_join(logs, orphaned, tx_key), hash_lookup)
    winning = materialize(
        candidates.filter("is_winning").select(*position_key).distinct()
    )
    for status, key in (
        ("kept", position_key),
        ("moved", TRANSFER_KEY),
        ("renumbered", tx_key),
    ):
        orphaned = orphaned.join(
            allow_skew_join(
                winning.groupBy(*key).agg(F.min("block_number").alias(status))
            ),
            key,
            "left",
        )
    return orphaned.selectExpr(
        "chain_id",
        "block_number",
        "block_hash",
        "tx_hash",
        "log_index",
        """CASE WHEN kept IS NOT NULL THEN 'kept' WHEN moved IS NOT NULL THEN 'moved'
            WHEN renumbered IS NOT NULL THEN 'renumbered' ELSE 'dropped' END AS fate""",
        "coalesce(kept, moved, renumbered) AS new_block_number",
    )


def credit_exposure(transfers: DataFrame) -> DataFrame:
    """Aggregate, per recipient and token, the rolled-back transfers whose transaction never became canonical again."""
    tx_key = ["tx_hash", "chain_id"]
    rolled_back = transfers.filter("NOT is_canonical")
    reincluded_txs = allow_skew_join(
        semi_join(
            transfers.filter("is_canonical").select(*tx_key), rolled_back, tx_key
        ).distinct()
    )
    return (
        with_amount(rolled_back.join(reincluded_txs, tx_key, "left_anti"))
        .groupBy("chain_id", "token_address", "to_address")
        .agg(
            expr("count(*) AS lost_transfers"),
            amounts.total("amount").alias("lost_value"),
            expr("max(reorg_detected_at) AS last_detected_at"),
        )
        .withColumn("lost_value", amounts.to_decimal_string("lost_value"))
    )
