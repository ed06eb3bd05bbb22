"""Streaming block jobs: indexing at the chain tip, finalization and reorg alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from chainlake.functions.times import from_unix_seconds
from chainlake.operators import replacements
from chainlake.operators.finality import finalizer_ticks
from chainlake.operators.headers import deduplicate_fetches, lowercase_hashes
from chainlake.operators.mutations import is_finalizable
from chainlake.operators.settings import DEFAULT_DEPTH
from chainlake.plans.maintenance import finalize_up_to, get_finalizable_blocks
from chainlake.primitives.concurrency import run_concurrently
from chainlake.primitives.keyed import diff_rows
from chainlake.primitives.ranges import MAX_POSITION, bounding_ranges, within_ranges
from chainlake.sources.schemas import BLOCK_KEY, HEIGHT_KEY
from chainlake.sources.scratch import materialize, pin
from chainlake.sources.store import BLOCKS, Snapshot, Store, Table, Transaction
from chainlake.sources.tables import read_table, seeded_store, stream_table
from chainlake.streaming.chain_state import update_chain_tips
from chainlake.streaming.runner import Polling, follow

LIVE_BLOCKS = Table(
    "live_blocks",
    """chain_id BIGINT, number BIGINT, hash STRING, parent_hash STRING, block_time TIMESTAMP_NTZ,
    is_canonical BOOLEAN, is_final BOOLEAN, first_seq BIGINT, last_seq BIGINT""",
    BLOCK_KEY,
    "number",
)
# Highest finality bound so far per chain. As of commit `version`, no block below `open_from` is pending finalization.
FINALITY_BOUNDS = Table(
    "finality_bounds", "chain_id BIGINT, bound BIGINT, open_from BIGINT, version BIGINT"
)
FINALIZED_IDS = Table(
    "finalized_ids", "id BIGINT, chain_id BIGINT, number BIGINT", position="number"
)
VIEWED_HEADERS = Table(
    "viewed_headers",
    "seq BIGINT, number BIGINT, chain_id BIGINT, hash STRING, parent_hash STRING, undone_by BIGINT",
    ["seq", *HEIGHT_KEY],
    "number",
)
# Maximum seq per height bucket, used to prune heights when reading the fetches from a given seq onward.
VIEWED_HEIGHT_BUCKETS = Table(
    "viewed_stretches", "chain_id BIGINT, first_height BIGINT, last_seq BIGINT"
)
HEIGHTS_PER_VIEW_BUCKET = 10_000
REORG_ALERTS = Table(
    "reorg_alerts",
    """seq BIGINT, chain_id BIGINT, number BIGINT, old_hash STRING, new_hash STRING, undone_heights BIGINT,
    is_deep BOOLEAN""",
    ["seq", *HEIGHT_KEY],
    "number",
)


def stream_index_blocks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Index the header stream, marking replaced blocks as non-canonical and finalizing those at the safe depth."""
    feed = stream_table(spark, data_dir, "raw_blocks")
    return follow(
        feed, Store(spark, store_dir), merge_blocks, LIVE_BLOCKS, polling
    ).drop("first_seq", "last_seq")


def stream_finalizer(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Stream tip polls and finalize stored canonical blocks once they reach the safe depth."""
    store = seeded_store(spark, store_dir, data_dir, BLOCKS)
    merge = partial(merge_polls, settings=read_table(spark, data_dir, "chain_settings"))
    blocks = follow(
        stream_table(spark, data_dir, "tip_polls"), store, merge, BLOCKS, polling
    )
    finalized_ids = store.read(FINALIZED_IDS).selectExpr("id", "true AS is_changed")
    return blocks.join(finalized_ids, "id", "left").selectExpr(
        "id", "chain_id", "number", "status", "is_changed IS TRUE AS newly_finalized"
    )


def stream_reorg_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Stream headers and emit an alert with the reorg depth for each block that replaces another."""
    feed = stream_table(spark, data_dir, "raw_blocks")
    return follow(feed, Store(spark, store_dir), merge_alerts, REORG_ALERTS, polling)


def merge_blocks(
    transaction: Transaction, headers: DataFrame, safe_depth: int = DEFAULT_DEPTH
) -> None:
    """Recompute block status at the heights in the batch and at those finalized by the new chain tips."""
    before = transaction.before
    tips = update_chain_tips(transaction, headers)
    finalizable_ranges = tips.filter(
        f"tip > greatest(previous_tip, {safe_depth})"
    ).selectExpr(
        "chain_id",
        f"IF(previous_tip > {safe_depth}, previous_tip - {safe_depth} + 1, {-MAX_POSITION}) AS low",
        f"tip - {safe_depth} AS high",
    )
    same_height_blocks = before.read_matching(LIVE_BLOCKS, headers, HEIGHT_KEY)
    existing = same_height_blocks.unionByName(
        before.read_ranges(LIVE_BLOCKS, finalizable_ranges)
    )
    incoming = lowercase_hashes(headers).select(
        *BLOCK_KEY,
        "parent_hash",
        from_unix_seconds("unix_time").alias("block_time"),
        expr("seq AS first_seq"),
        expr("seq AS last_seq"),
    )
    combined = incoming.unionByName(existing.select(*incoming.columns))
    latest_seqs = combined.groupBy(*HEIGHT_KEY).agg(
        expr("max(last_seq) AS winning_seq")
    )
    blocks = (
        combined.groupBy(*BLOCK_KEY)
        .agg(
            expr("min_by(parent_hash, first_seq) AS parent_hash"),
            expr("min_by(block_time, first_seq) AS block_time"),
            expr("min(first_seq) AS first_seq"),
            expr("max(last_seq) AS last_seq"),
        )
        .join(latest_seqs, HEIGHT_KEY)
        .join(tips, "chain_id")
        .selectExpr(
            *incoming.columns,
            "last_seq = winning_seq AS is_canonical",
            f"is_canonical AND tip > {safe_depth} AND number <= tip - {safe_depth} AS is_final",
        )
    )
    transaction.add(LIVE_BLOCKS, blocks)


def merge_polls(
    transaction: Transaction, polls: DataFrame, settings: DataFrame
) -> None:
    """Finalize blocks up to each chain's highest finality bound in the batch, if it exceeds the previous bound.

    Only heights that may be pending finalization are read, so the cost of a batch is independent of chain length.
    """
    before = transaction.before
    batch_bounds = (
        finalizer_ticks(polls, settings)
        .groupBy("chain_id")
        .agg(expr("max(finalized_up_to) AS high"))
    )
    chains = batch_bounds.join(
        _finality_progress(before), "chain_id", "full"
    ).selectExpr(
        "chain_id",
        f"coalesce(open_from, {-MAX_POSITION}) AS low",
        "high",
        "greatest(high, bound) AS reached",
        "high > coalesce(bound, 0) AS advances",
    )
    advancing_chains = (chains := pin(chains).coalesce(1)).filter("advances")
    bounds = advancing_chains.selectExpr("chain_id", "high AS bound")
    finalizable_blocks = get_finalizable_blocks(
        before.read_ranges(BLOCKS, advancing_chains), bounds
    )
    progress = chains.selectExpr(
        "chain_id",
        "reached AS bound",
        "IF(advances, high, low) AS open_from",
        f"{transaction.after.version}L AS version",
    )
    run_concurrently(
        polls.sparkSession,
        lambda: finalize_up_to(transaction, bounds, finalizable_blocks),
        lambda: transaction.replace(FINALITY_BOUNDS, progress),
        lambda: transaction.add(
            FINALIZED_IDS, finalizable_blocks.select("id", *HEIGHT_KEY)
        ),
    )


def merge_alerts(transaction: Transaction, headers: DataFrame) -> None:
    """Update reorg alerts by replaying each chain from its state just before its lowest seq in the batch.

    In-order batches need no replay of stored headers. A late-arriving header can update or retract earlier alerts.
    """
    before = transaction.before
    incoming = to_process = materialize(deduplicate_fetches(headers))
    to_replay = incoming.limit(0)
    if before.holds(VIEWED_HEADERS):
        seq_ranges = pin(
            bounding_ranges(incoming, "chain_id", "seq").withColumn(
                "high", lit(MAX_POSITION)
            )
        )
        to_replay = _read_fetches_in_range(before, seq_ranges)
        to_process = _union_prior_view(
            before, materialize(incoming.unionByName(to_replay).distinct()), seq_ranges
        )
    reorgs = replacements.find_replacements(to_process)
    viewed_headers = transaction.add(
        VIEWED_HEADERS, replacements.with_undone_by(to_process, reorgs)
    )
    alerts = replacements.with_undone_heights(reorgs, viewed_headers)
    stale_alerts = before.read_matching(REORG_ALERTS, to_replay, REORG_ALERTS.key)
    run_concurrently(
        headers.sparkSession,
        lambda: transaction.add(
            REORG_ALERTS, diff_rows(stale_alerts, alerts, REORG_ALERTS.key)
        ),
        lambda: transaction.replace(
            VIEWED_HEIGHT_BUCKETS, _get_viewed_buckets(before, incoming)
        ),
    )


def _finality_progress(before: Snapshot) -> DataFrame:
    """Read FINALITY_BOUNDS, lowering `open_from` to cover unfinalized blocks that other jobs have since written."""
    progress = before.read(FINALITY_BOUNDS)
    version = (
        progress.agg(F.max("version")).first()[0]
        if before.holds(FINALITY_BOUNDS)
        else None
    )
    if version in (None, before.version):
        return progress
    unfinalized = before.read_changed(BLOCKS, version).filter(
        is_finalizable(str(MAX_POSITION))
    )
    return (
        progress.unionByName(
            unfinalized.selectExpr("chain_id", "number AS open_from"),
            allowMissingColumns=True,
        )
        .groupBy("chain_id")
        .agg(expr("max(bound) AS bound"), expr("min(open_from) AS open_from"))
        .dropna(subset="bound")
    )


def _get_viewed_buckets(
    before: Snapshot, incoming: DataFrame | None = None
) -> DataFrame:
    """Return VIEWED_HEIGHT_BUCKETS merged with any `incoming` headers, deriving it from VIEWED_HEADERS if missing."""
    columns = (
        "chain_id",
        f"number - pmod(number, {HEIGHTS_PER_VIEW_BUCKET}) AS first_height",
        "seq AS last_seq",
    )
    table_exists = before.holds(VIEWED_HEIGHT_BUCKETS)
    df = (
        before.read(VIEWED_HEIGHT_BUCKETS)
        if table_exists
        else before.read(VIEWED_HEADERS).selectExpr(*columns)
    )
    df = df if incoming is None else incoming.selectExpr(*columns).union(df)
    return df.groupBy("chain_id", "first_height").agg(expr("max(last_seq) AS last_seq"))


def _read_fetches_in_range(before: Snapshot, seq_ranges: DataFrame) -> DataFrame:
    """Read the stored fetches within `seq_ranges`, skipping heights below the lowest bucket that contains one."""
    buckets = (
        _get_viewed_buckets(before)
        .join(seq_ranges, "chain_id")
        .filter("last_seq >= low")
    )
    heights = bounding_ranges(buckets, "chain_id", "first_height").withColumn(
        "high", lit(MAX_POSITION)
    )
    return within_ranges(
        before.read_ranges(VIEWED_HEADERS, heights), seq_ranges, "chain_id", "seq"
    ).drop("undone_by")


def _union_prior_view(
    before: Snapshot, fetches: DataFrame, seq_ranges: DataFrame
) -> DataFrame:
    """Union the `fetches` in `seq_ranges` with earlier ones not yet rolled back at the start of each range.

    Heights below each chain's lowest height in `fetches` do not affect the result and are skipped.
    """
    heights = bounding_ranges(fetches, "chain_id", "number").withColumn(
        "high", lit(MAX_POSITION)
    )
    candidates = before.read_ranges(VIEWED_HEADERS, heights).join(
        seq_ranges, "chain_id"
    )
    prior_view = candidates.filter("seq < low AND (undone_by < low) IS NOT TRUE")
    return fetches.unionByName(prior_view.select(*fetches.columns))
