"""Indexing jobs that build the block and transfer tables from headers and logs."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from chainlake.functions.hexes import apply_with_packed_hex
from chainlake.functions.times import utc_now
from chainlake.operators import indexer, mutations, pairing, resync, rpc
from chainlake.operators.headers import (
    current_headers,
    filter_logs_by_blocks,
    filter_raw_logs_by_blocks,
)
from chainlake.operators.logs import log_completeness, decode_transfer_logs
from chainlake.plans.ingestion import quarantine_malformed_logs
from chainlake.primitives.concurrency import run_concurrently
from chainlake.primitives.keyed import (
    exact_sums,
    first_by,
    max_id_subquery,
    upsert_rows,
)
from chainlake.primitives.ranges import bounding_ranges, within_ranges
from chainlake.sources.layout import HEIGHT_PARTITIONS, HEX_CODEC, partition_by_time
from chainlake.sources.schemas import (
    BLOCK_KEY,
    HEIGHT_KEY,
    TRANSFER_COLUMNS,
    TRANSFER_HEIGHT_KEY,
    TRANSFER_KEY,
)
from chainlake.sources.scratch import materialize, materialize_lookup, pin
from chainlake.sources.store import (
    BLOCKS,
    TRANSFERS,
    Snapshot,
    Store,
    Table,
    Transaction,
)
from chainlake.sources.tables import (
    read_feed,
    read_optional_table,
    read_table,
    read_tables,
    seeded_store,
)

log = logging.getLogger(__name__)

RUN_REPORTS = Table(
    "run_reports",
    """run BIGINT, run_at TIMESTAMP_NTZ, duration_s DOUBLE, chain_id BIGINT, tip BIGINT, range_start BIGINT,
    range_end BIGINT, outcome STRING, first_height BIGINT, last_good_height BIGINT, blocks_indexed BIGINT,
    ancestor_search STRING, ancestor BIGINT, reorg_depth BIGINT, is_deep_reorg BOOLEAN, clash_at BIGINT,
    final_up_to BIGINT, lag BIGINT, is_lagging BOOLEAN""",
    split=partition_by_time("run_at", hours=1),
)
TRANSFER_COUNTS = Table(
    "transfer_counts",
    "number BIGINT, chain_id BIGINT, hash STRING, transfer_count BIGINT",
    BLOCK_KEY,
    "number",
)
UNSYNCED_RANGES = Table(
    "unsynced_ranges",
    "chain_id BIGINT, gap_start BIGINT, gap_end BIGINT, missing_count BIGINT",
)

# Maps each alert condition on a run report to the SQL expression for its log message.
_ALERT_MESSAGES = {
    "is_deep_reorg": "'deep reorganization of depth ' || reorg_depth",
    "outcome = 'ancestor_not_found'": "'no common ancestor: ' || ancestor_search",
    "outcome = 'stopped_early'": "'indexing stopped after height ' || last_good_height",
    "is_lagging": "'lag of ' || lag || ' blocks'",
}


@dataclass(frozen=True)
class RunStartState:
    """Initial state of an index run. Callers that track it can pass it in to avoid some full table scans.

    Each chain's tip is its maximum `number` in `tips`. `open_blocks` contains at least each chain's last processed
    block and its unfinalized blocks. `last_id` is an upper bound on block ids. `heights_of` maps decoded transfers
    to height ranges that cover all stored transfers with the same keys.

    A run only detects forks revealed by the next header. Callers can pass other forks in `replaced`, as per-chain
    ranges from `replaced_from` through `replaced_to`, and the run starts below them. Transfers rolled back at or
    above a chain's `rewound_from` in `rewound` take their values from the block in which they are re-mined.
    """

    tips: DataFrame
    open_blocks: DataFrame
    last_id: Column
    heights_of: Callable[[DataFrame], DataFrame] | None = None
    replaced: DataFrame | None = None
    rewound: DataFrame | None = None

    def staying(self, blocks: DataFrame) -> DataFrame:
        return (
            blocks
            if self.replaced is None
            else indexer.drop_replaced_blocks(blocks, self.replaced)
        )


def resume_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the height range of each chain's next index run from the stored blocks, the tip and the settings."""
    tables = read_tables(
        spark, data_dir, "chain_settings", "stored_blocks", "raw_blocks"
    )
    return indexer.resume_ranges(*tables).drop("safe_depth")


def index_backfill_blocks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill a new store from each start block to the confirmed tip. Returns the blocks with transfer counts."""
    settings, headers, logs = _read_run_inputs(spark, data_dir)
    with Store(spark, store_dir).transaction() as transaction:
        run_index(transaction, settings, headers, logs, count_transfers=True)
        if transaction.before.holds(BLOCKS):
            # Blocks indexed by another job have no transfer count yet.
            existing_counts = transaction.after.read(TRANSFER_COUNTS)
            uncounted_blocks = materialize(
                transaction.before.read(BLOCKS).join(
                    existing_counts, BLOCK_KEY, "left_anti"
                )
            )
            logs_in_range = within_ranges(
                logs,
                bounding_ranges(uncounted_blocks, "chain_id", "number"),
                "chain_id",
                "block_number",
            )
            _count_transfers(
                transaction,
                uncounted_blocks,
                decode_transfer_logs(
                    filter_raw_logs_by_blocks(logs_in_range, uncounted_blocks)
                ),
            )
    blocks = transaction.after.read(BLOCKS).join(
        transaction.after.read(TRANSFER_COUNTS), BLOCK_KEY
    )
    return blocks.select(
        "chain_id",
        "number",
        "hash",
        "parent_hash",
        "block_time",
        "status",
        "transfer_count",
    )


def index_backfill_transfers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill a new store from each start block to the confirmed tip. Returns the transfers."""
    inputs = _read_run_inputs(spark, data_dir)
    return (
        _index_store(Store(spark, store_dir), *inputs)
        .read(TRANSFERS)
        .select(*TRANSFER_COLUMNS)
    )


def index_resume_blocks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resume header-only indexing from the stored blocks: roll back a fork, catch up and finalize."""
    store = seeded_store(spark, store_dir, data_dir, BLOCKS)
    settings = read_table(spark, data_dir, "chain_settings")
    headers = read_feed(spark, data_dir, "raw_blocks")
    blocks = _index_store(store, settings, headers, None).read(BLOCKS)
    status_exprs = "is_canonical", "processed_at IS NOT NULL AS is_processed", "status"
    return blocks.selectExpr("chain_id", "number", "hash", "parent_hash", *status_exprs)


def index_resume_transfers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resume from both stored tables: roll back a fork, complete partially processed blocks and add new transfers."""
    store = seeded_store(spark, store_dir, data_dir, BLOCKS, TRANSFERS)
    inputs = _read_run_inputs(spark, data_dir)
    return (
        _index_store(store, *inputs)
        .read(TRANSFERS)
        .select(*TRANSFER_COLUMNS, "is_canonical")
    )


def finish_half_done_blocks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Complete partially processed blocks that a restart would skip, if all their logs have been ingested.

    Returns every partially processed block as 'finished', 'logs_missing', 'logs_incomplete' or 'left_to_restart'.
    """
    logs = read_table(spark, data_dir, "raw_logs")
    with seeded_store(
        spark, store_dir, data_dir, BLOCKS, TRANSFERS
    ).transaction() as transaction:
        before = transaction.before
        block_outcomes = materialize_lookup(
            indexer.assess_unprocessed_blocks(before.read(BLOCKS), logs)
        )
        finished_blocks = block_outcomes.filter("outcome = 'finished'")
        _add_transfers(transaction, filter_raw_logs_by_blocks(logs, finished_blocks))
        transaction.update(
            BLOCKS,
            lambda df: mutations.mark_blocks_processed(df, finished_blocks, utc_now()),
            affected=lambda: before.read_matching(BLOCKS, finished_blocks, BLOCK_KEY),
        )
    return block_outcomes


def recover_index(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recover from a writer that stopped mid-block, and return each chain's control totals.

    Every current header above the last processed height is indexed with its transfers, skipping depth and parent
    hash checks. Writes are idempotent, so a partially processed block's existing rows are kept and not duplicated.
    """
    headers = read_feed(spark, data_dir, "raw_blocks")
    logs = read_feed(spark, data_dir, "raw_logs")
    with seeded_store(
        spark, store_dir, data_dir, BLOCKS, TRANSFERS
    ).transaction() as transaction:
        before = transaction.before
        blocks = before.read(BLOCKS)
        ranges = pin(indexer.unprocessed_ranges(blocks, headers))
        latest_headers = materialize(
            current_headers(within_ranges(headers, ranges, "chain_id", "number"))
        )
        block_logs = filter_raw_logs_by_blocks(
            within_ranges(logs, ranges, "chain_id", "block_number"), latest_headers
        )
        run_concurrently(
            spark,
            lambda: _add_transfers(transaction, block_logs),
            lambda: transaction.update(
                BLOCKS,
                lambda df: indexer.save_as_processed(
                    df, latest_headers, max_id_subquery(blocks), utc_now()
                ),
                affected=lambda: before.read_ranges(BLOCKS, ranges),
            ),
        )
    return ranges.selectExpr("chain_id", "low AS resumed_from").join(
        control_totals(transaction.after), "chain_id"
    )


def resync_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resync the stored heights from the node: fill gaps, replace orphaned blocks at any depth and repair transfers.

    A height is synced if the next header confirms its header. Its block is marked processed if its logs have no gaps,
    or if it has no logs and the node's latest response confirms that. Returns the changed transfers with their
    `action`. Skipped heights are recorded in the store's UNSYNCED_RANGES.
    """
    headers = read_feed(spark, data_dir, "raw_blocks")
    logs = read_feed(spark, data_dir, "raw_logs")
    with seeded_store(
        spark, store_dir, data_dir, BLOCKS, TRANSFERS
    ).transaction() as transaction:
        before, now = transaction.before, utc_now()
        stored_ranges = pin(bounding_ranges(before.read(BLOCKS), "chain_id", "number"))
        headers_in_range = within_ranges(
            headers,
            stored_ranges.withColumn("high", expr("high + 1")),
            "chain_id",
            "number",
        )
        confirmed_headers = materialize(
            resync.confirmed_headers(current_headers(headers_in_range))
        )
        scan_ranges = bounding_ranges(confirmed_headers, "chain_id", "number")
        block_logs = materialize(
            filter_raw_logs_by_blocks(
                within_ranges(logs, scan_ranges, "chain_id", "block_number"),
                confirmed_headers,
            )
        )
        log_arrays = pairing.log_arrays(
            rpc.parse_log_entries(read_optional_table(spark, data_dir, "rpc_responses"))
        )
        synced_headers = materialize(
            resync.with_log_completeness(
                confirmed_headers, log_completeness(block_logs), log_arrays
            )
        )
        existing_blocks = before.read_matching(BLOCKS, synced_headers, HEIGHT_KEY)

        node_transfers = materialize(
            deduplicate_transfers(decode_transfer_logs(block_logs))
        )
        matched_transfers = before.read_matching(
            TRANSFERS, node_transfers, TRANSFER_KEY
        )
        diverged_transfers = before.read_matching(
            TRANSFERS,
            resync.find_diverged_heights(existing_blocks, synced_headers),
            TRANSFER_HEIGHT_KEY,
        )
        changes = materialize(
            resync.transfer_changes(
                node_transfers, matched_transfers, diverged_transfers, now
            )
        )
        upserts = changes.drop("action")
        last_id = max_id_subquery(before.read(BLOCKS))
        run_concurrently(
            spark,
            lambda: transaction.update(
                TRANSFERS,
                lambda df: upsert_rows(df, upserts, TRANSFER_KEY),
                affected=lambda: matched_transfers.join(
                    upserts, TRANSFER_KEY, "left_semi"
                ),
                removes_keys=True,
            ),
            lambda: transaction.update(
                BLOCKS,
                lambda df: resync.sync_blocks(df, synced_headers, last_id, now),
                lambda: existing_blocks,
            ),
            lambda: transaction.replace(
                UNSYNCED_RANGES, resync.unsynced_ranges(stored_ranges, synced_headers)
            ),
        )
    return changes.drop("reorg_detected_at")


def run_index(
    transaction: Transaction,
    settings: DataFrame,
    headers: DataFrame,
    logs: DataFrame | None,
    *,
    start: RunStartState | None = None,
    new_logs: DataFrame | None = None,
    count_transfers: bool = False,
    quarantines: bool = True,
) -> DataFrame:
    """Run the indexer once over all configured chains and return the run report, which is also saved to RUN_REPORTS.

    Progress is read only from the store. The rollback, blocks, transfers and processed markers share one transaction,
    so readers never see a processed block without its transfers. If `quarantines` is true, malformed logs at the
    indexed heights or with a null height are quarantined. Without `logs`, only headers are indexed. `new_logs` holds
    the logs received since the last run; if any belong to already processed blocks, their transfers are saved too.
    """
    before = transaction.after
    now = utc_now()
    start_time = time.monotonic()
    if logs is None and _has_transfers(before):
        raise ValueError(
            "this store has transfers, which a run without logs would leave behind"
        )
    start = start or RunStartState(
        headers, before.read(BLOCKS), max_id_subquery(before.read(BLOCKS))
    )
    ranges = indexer.resume_ranges(
        settings, start.staying(start.open_blocks), start.tips
    )
    ranges = pin(ranges.join(settings, "chain_id", "left_semi"))
    scan_ranges = indexer.run_scan_ranges(ranges)
    latest_headers = materialize(
        current_headers(within_ranges(headers, scan_ranges, "chain_id", "number")),
        HEX_CODEC,
    )
    plans = indexer.plan_runs(
        ranges, start.staying(before.read_ranges(BLOCKS, scan_ranges)), latest_headers
    )
    plans = pin(
        plans if start.replaced is None else indexer.with_rewinds(plans, start.replaced)
    )
    planned_headers = within_ranges(
        latest_headers, indexer.indexed_ranges(plans), "chain_id", "number"
    )

    def read_affected_blocks() -> DataFrame:
        rewritten_blocks = before.read_ranges(BLOCKS, indexer.rewritten_ranges(plans))
        return rewritten_blocks.unionByName(
            indexer.blocks_to_finalize(start.open_blocks, plans)
        )

    def index_blocks(df: DataFrame) -> DataFrame:
        index_fn = (
            indexer.index_blocks if before.holds(BLOCKS) else indexer.index_all_blocks
        )
        return index_fn(df, plans, planned_headers, start.last_id, now)

    def index_logs(raw_logs: DataFrame) -> None:
        block_keys = planned_headers.select(*BLOCK_KEY)
        if new_logs is not None:
            late_logs, late_block_keys = _find_late_logs(before, new_logs, plans)
            raw_logs, block_keys = raw_logs.unionByName(
                late_logs
            ), block_keys.unionByName(late_block_keys)
        decoded = apply_with_packed_hex(
            decode_transfer_logs(raw_logs),
            lambda df: filter_logs_by_blocks(df, block_keys),
            keys=["block_hash"],
        )
        if count_transfers or before.holds(TRANSFERS):
            decoded = materialize(decoded, HEX_CODEC)
        if count_transfers:
            _count_transfers(transaction, planned_headers, decoded)
        _save_transfers(transaction, start, plans, decoded, now)

    writes = [lambda: transaction.update(BLOCKS, index_blocks, read_affected_blocks)]
    if logs is not None:
        logs_in_range = within_ranges(
            logs, indexer.indexed_ranges(plans), "chain_id", "block_number"
        )
        writes.append(lambda: index_logs(logs_in_range))
        if quarantines:
            pending_logs = logs.filter("block_number IS NULL").drop(*HEIGHT_PARTITIONS)
            writes.append(
                lambda: quarantine_malformed_logs(
                    transaction, logs_in_range.unionByName(pending_logs)
                )
            )
    run_concurrently(headers.sparkSession, *writes)
    return _save_run_report(
        transaction,
        plans.withColumns(
            {"run_at": now, "duration_s": lit(time.monotonic() - start_time)}
        ),
    )


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Compute row counts and the exact sum of transfer values per chain, for reconciling two stores."""
    transfers = snapshot.read(TRANSFERS)
    return (
        snapshot.read(BLOCKS)
        .groupBy("chain_id")
        .agg(
            expr("count(*) AS block_count"),
            expr("count(processed_at) AS processed_count"),
        )
        .join(
            transfers.groupBy("chain_id").agg(expr("count(*) AS transfer_count")),
            "chain_id",
            "left",
        )
        .join(
            exact_sums(transfers, ["chain_id"], "value").withColumnRenamed(
                "value", "value_sum"
            ),
            "chain_id",
            "left",
        )
        .fillna({"transfer_count": 0, "value_sum": "0"})
    )


def deduplicate_transfers(decoded: DataFrame) -> DataFrame:
    """Keep the first decoded log for each transfer key, ordered by `block_number` and `seq`."""
    transfers = decoded.select(*TRANSFER_COLUMNS, "seq")
    return apply_with_packed_hex(
        transfers,
        lambda df: first_by(df, TRANSFER_KEY, "block_number", "seq"),
        keys=TRANSFER_KEY,
    )


def _read_run_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    feeds = (read_feed(spark, data_dir, name) for name in ("raw_blocks", "raw_logs"))
    return read_table(spark, data_dir, "chain_settings"), *feeds


def _index_store(
    store: Store, settings: DataFrame, headers: DataFrame, logs: DataFrame | None
) -> Snapshot:
    with store.transaction() as transaction:
        run_index(transaction, settings, headers, logs)
    return store.snapshot()


def _has_transfers(snapshot: Snapshot) -> bool:
    """Check for transfers, including an uncommitted table in the store directory, since readers also see it."""
    transfers_on_disk = read_optional_table(
        snapshot.store.spark, snapshot.store.root, TRANSFERS.name
    )
    return snapshot.holds(TRANSFERS) or not transfers_on_disk.isEmpty()


def _add_transfers(transaction: Transaction, raw_logs: DataFrame) -> None:
    new_transfers = materialize(deduplicate_transfers(decode_transfer_logs(raw_logs)))
    transaction.update(
        TRANSFERS,
        lambda df: mutations.upsert_transfers(df, new_transfers).drop("action"),
        affected=lambda: transaction.before.read_matching(
            TRANSFERS, new_transfers, TRANSFER_KEY
        ),
    )


def _save_transfers(
    transaction: Transaction,
    start: RunStartState,
    plans: DataFrame,
    decoded: DataFrame,
    now: Column,
) -> None:
    snapshot = transaction.after
    new_transfers = deduplicate_transfers(decoded)
    has_rewinds = start.rewound is not None and not start.rewound.dropna().isEmpty()

    def read_affected_transfers() -> DataFrame:
        """Read the stored transfers that this run rolls back or saves again at any height."""
        rolled_back = snapshot.read_ranges(TRANSFERS, indexer.rolled_back_ranges(plans))
        height_ranges = start.heights_of(decoded) if start.heights_of else None
        return rolled_back.unionByName(
            snapshot.read_matching(TRANSFERS, decoded, TRANSFER_KEY, height_ranges)
        ).distinct()

    def index_transfers(df: DataFrame) -> DataFrame:
        df = (
            indexer.drop_remined_transfers(df, plans, decoded, start.rewound)
            if has_rewinds
            else df
        )
        index_fn = (
            indexer.index_transfers
            if snapshot.holds(TRANSFERS)
            else indexer.index_all_transfers
        )
        return index_fn(df, plans, new_transfers, now)

    transaction.update(
        TRANSFERS, index_transfers, read_affected_transfers, removes_keys=has_rewinds
    )


def _count_transfers(
    transaction: Transaction, blocks: DataFrame, decoded: DataFrame
) -> None:
    """Save transfer counts per block. Uses decoded logs: a key mined in two blocks is stored once but counts in both."""
    keys = decoded.selectExpr(
        "block_number AS number", "block_hash AS hash", *TRANSFER_KEY
    ).distinct()
    counts = keys.groupBy(*BLOCK_KEY).agg(count("*").alias("transfer_count"))
    transaction.add(
        TRANSFER_COUNTS,
        blocks.select(*BLOCK_KEY).join(counts, BLOCK_KEY, "left").fillna(0),
    )


def _find_late_logs(
    before: Snapshot, new_logs: DataFrame, plans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return late-arriving logs below the planned range, and the keys of processed canonical blocks at their heights."""
    late_logs = materialize(
        new_logs.join(plans, "chain_id")
        .filter("block_number < first_height")
        .select(*new_logs.columns)
    )
    blocks = before.read_matching(
        BLOCKS, late_logs.selectExpr("block_number AS number", "chain_id"), HEIGHT_KEY
    )
    return late_logs, blocks.filter("is_canonical AND processed_at IS NOT NULL").select(
        *BLOCK_KEY
    )


def _save_run_report(transaction: Transaction, plans: DataFrame) -> DataFrame:
    """Save the run report and log its alerts."""
    messages = ", ".join(
        f"IF({condition}, {message}, NULL)"
        for condition, message in _ALERT_MESSAGES.items()
    )
    alerts = plans.selectExpr(
        "chain_id", f"concat_ws('; ', {messages}) AS message"
    ).filter("message != ''")
    for chain_id, message in alerts.coalesce(1).toLocalIterator():
        log.warning("ALERT on chain %d: %s", chain_id, message)
    report = plans.selectExpr(f"{transaction.after.version}L AS run", "*")
    return transaction.add(RUN_REPORTS, report)
