"""Continuous service running the indexer, finalizer and lag monitor. New headers, logs or RPC responses trigger a cycle.

Each cycle lands the new data by chain and height, then indexes the heights that are ready. It reads only those
heights, and uses the stream's keyed state to locate re-mined transfers, so its cost does not grow with the history.

The first cycle backfills from the raw feeds only. RPC responses then extend those feeds: they are ordered after all
raw rows, and from that height up the service reconciles each height with its latest response, regardless of batching.
"""

import time
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chainlake.functions.times import utc_now
from chainlake.operators import indexer, reads, rpc, service_log
from chainlake.operators.headers import current_hashes
from chainlake.operators.logs import filter_by_signature
from chainlake.operators.monitoring import service_status
from chainlake.operators.settings import with_settings
from chainlake.plans import ingestion
from chainlake.plans.indexing import RUN_REPORTS, RunStartState, run_index
from chainlake.primitives.concurrency import run_concurrently
from chainlake.primitives.keyed import max_id_subquery, union_by_name
from chainlake.primitives.ranges import MAX_POSITION, bounding_ranges, within_ranges
from chainlake.primitives.running import with_dense_ids
from chainlake.sources.layout import HEX_CODEC, with_topic0
from chainlake.sources.schemas import BLOCK_KEY, HEIGHT_KEY
from chainlake.sources.scratch import pin, scratch_scope
from chainlake.sources.store import (
    BLOCKS,
    RUN_EVENTS,
    TIP_POLLS,
    TRANSFERS,
    Snapshot,
    Store,
    Table,
    Transaction,
)
from chainlake.sources.tables import (
    read_table,
    seeded_store,
    stream_reader,
    stream_table,
)
from chainlake.streaming.keyed_state import KEY_HEIGHT_RANGES, heights_of, key_spans
from chainlake.streaming.lag_watch import LAG_ALERTS, get_alert_store, watching_lag
from chainlake.streaming.landing import LANDED_HEADERS, LANDED_LOGS, file_feeds
from chainlake.streaming.progress import ProgressLog
from chainlake.streaming.runner import Polling, follow

# Per-chain watermarks that let a cycle avoid full table scans. `indexed_from` is the lowest indexed height,
# `followed_from` the lowest height at which RPC responses apply, and `rewound_from` the lowest height at which the
# service rolled back its own blocks. The last processed block and all unfinalized blocks are at or above `open_from`.
PROGRESS = Table(
    "service_progress",
    """chain_id BIGINT, tip BIGINT, indexed_from BIGINT, followed_from BIGINT, rewound_from BIGINT, open_from BIGINT,
    last_processed BIGINT, last_block_id BIGINT""",
)
_MIN_COLUMNS = ("indexed_from", "followed_from", "rewound_from", "open_from")
_MAX_COLUMNS = ("tip", "last_processed", "last_block_id")

# Each commit has its own range of ids for events and polls.
_ID_BITS = 36


def continuous_service(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
    defaults: Mapping[str, int] | None = None,
) -> DataFrame:
    """Catch up from the stored tables, then index, roll back, finalize and monitor lag as data arrives.

    A chain's tip is its highest raw header or RPC-reported tip, so finality and lag update even without new headers.
    `defaults` supplies `start_block`, `ingestion_depth` or `safe_depth` for chains that leave them unset. Writes
    `run_events` and `tip_polls` for the monitoring jobs, per-run details to RUN_REPORTS, and Spark's per-cycle
    timings to STREAM_BATCHES. Returns each chain's counters and gauges.
    """
    store = seeded_store(spark, store_dir, data_dir, BLOCKS, TRANSFERS)
    service = _Service(
        store, data_dir, defaults or {}, ProgressLog(store), datetime.now(UTC)
    )
    start_version = store.snapshot().version
    with service.batches, (
        watching_lag(store, data_dir, service.standing, polling)
        if polling
        else nullcontext()
    ):
        reports = follow(service.feed(), store, service.run_cycle, RUN_REPORTS, polling)
    if store.snapshot().version > start_version:
        with scratch_scope(spark), store.transaction() as transaction:
            chains = (
                reports.filter(f"run > {start_version}").select("chain_id").distinct()
            )
            service.record(
                transaction, service_log.build_stop_records(chains, utc_now())
            )
    snapshot = store.snapshot()
    return service_status(
        with_settings(
            snapshot.read(PROGRESS).join(service.settings(), "chain_id", "left_semi"),
            service.settings(),
        ),
        reads.store_status(snapshot.read(BLOCKS), snapshot.read(TRANSFERS)),
        snapshot.read(ingestion.NODE_ANSWERS),
        reports,
        get_alert_store(store).read(LAG_ALERTS),
    )


@dataclass(frozen=True)
class _Service:
    """A single service instance, from startup to shutdown."""

    store: Store
    data_dir: str
    defaults: Mapping[str, int]
    batches: ProgressLog
    started_at: datetime

    def settings(self) -> DataFrame:
        """Reload the chain settings on every call so that changes take effect without a restart."""
        return read_table(self.store.spark, self.data_dir, "chain_settings").fillna(
            dict(self.defaults)
        )

    def standing(self) -> DataFrame:
        snapshot = self.store.snapshot()
        blocks_unchanged = _is_unchanged(snapshot, BLOCKS)
        progress = (
            snapshot.read(PROGRESS)
            if blocks_unchanged
            else indexer.last_processed(snapshot.read(BLOCKS))
        )
        return with_settings(
            progress.select("chain_id", "last_processed"), self.settings()
        )

    def feed(self) -> dict[str, DataFrame]:
        """Build the input streams. Raw feeds have no batch size limit because the backfill needs all available data."""
        spark = self.store.spark
        headers = stream_table(spark, self.data_dir, "raw_blocks", is_limited=False)
        logs = stream_table(spark, self.data_dir, "raw_logs", is_limited=False)
        responses = stream_table(spark, self.data_dir, "rpc_responses")
        keys = (
            filter_by_signature(df).selectExpr(
                "lower(tx_hash) AS tx_hash", "chain_id", "block_number"
            )
            for df in (logs, rpc.parse_logs(responses))
        )
        spans = key_spans(
            union_by_name(*keys, _stream_stored_keys(self.store.snapshot()))
        )
        return {
            "headers": headers,
            "logs": logs,
            "responses": responses,
            "spans": spans,
        }

    def run_cycle(
        self,
        transaction: Transaction,
        headers: DataFrame,
        logs: DataFrame,
        responses: DataFrame,
        spans: DataFrame,
    ) -> None:
        spark = self.store.spark
        before = transaction.before
        settings = self.settings()
        start_time = time.monotonic()
        ingested, *_ = run_concurrently(
            spark,
            lambda: ingestion.ingest_responses(transaction, responses),
            lambda: ingestion.quarantine_malformed_logs(transaction, logs),
            lambda: file_feeds(transaction, headers, logs),
            lambda: transaction.add(KEY_HEIGHT_RANGES, spans),
        )
        landed = transaction.after
        all_headers = rpc.union_header_feeds(
            landed.scan(LANDED_HEADERS), landed.scan(ingestion.NODE_HEADERS)
        )
        all_logs = rpc.union_log_feeds(
            landed.scan(LANDED_LOGS), landed.scan(ingestion.NODE_LOGS)
        )

        watermarks, reports = before.read(PROGRESS), []
        tips = union_by_name(
            headers.selectExpr("chain_id", "number AS tip"),
            ingested.outcomes.select("chain_id", "tip"),
        )
        if not before.holds(PROGRESS):
            feeds = landed.scan(LANDED_HEADERS), landed.scan(LANDED_LOGS)
            reports.append(
                pin(run_index(transaction, settings, *feeds, quarantines=False))
            )
            watermarks = union_by_name(
                watermarks,
                reports[0].selectExpr("chain_id", "first_height AS indexed_from"),
            )
            headers, logs = headers.limit(0), logs.limit(0)
        if not _is_unchanged(before, BLOCKS):
            watermarks = union_by_name(
                watermarks.drop("open_from", "last_processed"),
                _compute_block_watermarks(transaction.after.read(BLOCKS)),
            )
        progress = pin(_merge_progress_by_chain(watermarks, tips))

        new_headers = rpc.union_header_feeds(
            _filter_from_watermark(headers, "number", progress, "indexed_from"),
            _filter_from_watermark(
                ingested.headers, "number", progress, "followed_from"
            ),
        )
        replaced = pin(
            _find_lowest_replaced_heights(
                transaction.after, new_headers, all_headers, progress
            )
        )
        rewound = replaced.selectExpr(
            "chain_id", "replaced_from AS rewound_from", "replaced_from - 1 AS reopened"
        )
        progress = pin(_merge_reopened_watermarks(progress, rewound))
        start_state = RunStartState(
            tips=progress.filter("tip IS NOT NULL").selectExpr(
                "chain_id", "tip AS number"
            ),
            open_blocks=transaction.after.read_ranges(
                BLOCKS, _get_unfinalized_ranges(progress)
            ),
            last_id=max_id_subquery(progress, "last_block_id"),
            heights_of=partial(heights_of, landed),
            replaced=replaced,
            rewound=progress.select("chain_id", "rewound_from"),
        )
        new_logs = _filter_from_watermark(
            ingested.logs, "block_number", progress, "followed_from"
        )
        new_logs = rpc.union_log_feeds(with_topic0(logs), new_logs)
        feeds = all_headers, all_logs
        reports.append(
            pin(
                run_index(
                    transaction,
                    settings,
                    *feeds,
                    start=start_state,
                    new_logs=new_logs,
                    quarantines=False,
                )
            )
        )

        def record_cycle() -> None:
            run_records = [
                service_log.build_run_records(report, all_logs) for report in reports
            ]
            duration_s = time.monotonic() - start_time
            now = utc_now()
            cycle_records = service_log.build_cycle_records(
                ingested.outcomes,
                run_records,
                reports[-1],
                self.started_at,
                now,
                duration_s,
            )
            self.record(transaction, cycle_records)

        run_concurrently(
            spark,
            record_cycle,
            lambda: _update_progress(transaction, progress, reports[-1]),
        )

    def record(self, transaction: Transaction, records: DataFrame) -> None:
        id_offset = lit(transaction.after.version << _ID_BITS)
        records_with_ids = with_dense_ids(
            records, "event_id", service_log.RECORD_ORDER, id_offset
        ).withColumns(
            {
                "poll_id": col("event_id"),
                "run_id": lit(service_log.run_id(self.started_at)),
            }
        )
        run_concurrently(
            self.store.spark,
            lambda: transaction.add(
                RUN_EVENTS, records_with_ids.filter("poller IS NULL")
            ),
            lambda: transaction.add(
                TIP_POLLS, records_with_ids.filter("poller IS NOT NULL")
            ),
            lambda: self.batches.write(transaction),
        )


def _is_unchanged(snapshot: Snapshot, table: Table) -> bool:
    """Return whether the table is unchanged since the service's last cycle. Other jobs may also write to it."""
    version = snapshot.written_at(PROGRESS)
    return (
        version > 0
        and snapshot.store.snapshot(version).folders[table.name]
        == snapshot.folders[table.name]
    )


def _stream_stored_keys(snapshot: Snapshot) -> DataFrame:
    """Stream the keys of transfers written outside the service so they can be added to the keyed state."""
    keys_dir = f"{snapshot.store.root}/stored_keys"
    schema = "tx_hash STRING, chain_id BIGINT, block_number BIGINT"
    if not _is_unchanged(snapshot, TRANSFERS):
        version = snapshot.written_at(PROGRESS)
        untracked = (
            snapshot.read_changed(TRANSFERS, version)
            if version
            else snapshot.read(TRANSFERS)
        )
        untracked.select("tx_hash", "chain_id", "block_number").write.mode(
            "append"
        ).parquet(keys_dir, compression=HEX_CODEC)
    return (
        stream_reader(snapshot.store.spark, is_limited=False)
        .schema(schema)
        .parquet(keys_dir)
    )


def _compute_block_watermarks(blocks: DataFrame) -> DataFrame:
    last_processed = "max(IF(is_canonical AND processed_at IS NOT NULL, number, NULL))"
    first_unfinalized = "min(IF(is_canonical AND status != 'FINALIZED', number, NULL))"
    return blocks.groupBy("chain_id").agg(
        expr(
            f"IF({last_processed} > 0, least({last_processed}, {first_unfinalized}), NULL) AS open_from"
        ),
        expr(f"{last_processed} AS last_processed"),
        expr("max(id) AS last_block_id"),
    )


def _merge_progress_by_chain(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames that each have a subset of the PROGRESS columns into one row per chain."""
    aggs = (
        *(F.min(name).alias(name) for name in _MIN_COLUMNS),
        *(F.max(name).alias(name) for name in _MAX_COLUMNS),
    )
    return union_by_name(*dfs).groupBy("chain_id").agg(*aggs)


def _merge_reopened_watermarks(progress: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Merge in `watermarks` and lower `open_from` to `reopened`. A null `open_from` means no lower bound."""
    joined = progress.join(
        watermarks.select("chain_id", "reopened"), "chain_id", "left"
    )
    return _merge_progress_by_chain(
        joined.withColumn(
            "open_from", expr("IF(reopened < open_from, reopened, open_from)")
        ),
        watermarks,
    )


def _get_unfinalized_ranges(progress: DataFrame) -> DataFrame:
    return progress.selectExpr(
        "chain_id",
        f"coalesce(open_from, {-MAX_POSITION}) AS low",
        f"{MAX_POSITION} AS high",
    )


def _filter_from_watermark(
    df: DataFrame, height_col: str, progress: DataFrame, watermark_col: str
) -> DataFrame:
    return (
        df.join(progress.select("chain_id", watermark_col), "chain_id")
        .filter(f"{height_col} >= {watermark_col}")
        .drop(watermark_col)
    )


def _find_lowest_replaced_heights(
    snapshot: Snapshot,
    new_headers: DataFrame,
    all_headers: DataFrame,
    progress: DataFrame,
) -> DataFrame:
    """Return each chain's lowest processed height whose block was replaced in this batch, as `replaced_from`."""
    upper_bounds = progress.selectExpr("chain_id", "last_processed AS replaced_to")
    affected = (
        new_headers.join(upper_bounds, "chain_id")
        .filter("number <= replaced_to")
        .select(*HEIGHT_KEY, "replaced_to")
    )
    ranges = pin(bounding_ranges(affected, "chain_id", "number"))
    current = current_hashes(within_ranges(all_headers, ranges, "chain_id", "number"))
    unmatched = current.join(
        snapshot.read_ranges(BLOCKS, ranges).filter("is_canonical"),
        BLOCK_KEY,
        "left_anti",
    )
    replaced = affected.join(unmatched, HEIGHT_KEY, "left_semi")
    return replaced.groupBy("chain_id", "replaced_to").agg(
        F.min("number").alias("replaced_from")
    )


def _update_progress(
    transaction: Transaction, progress: DataFrame, report: DataFrame
) -> None:
    """Recompute the watermarks from the blocks that were unfinalized or have been rolled back."""
    start_exprs = (
        f"first_height AS {name}" for name in ("indexed_from", "followed_from")
    )
    progress = pin(
        _merge_reopened_watermarks(
            progress,
            report.selectExpr("chain_id", "ancestor AS reopened", *start_exprs),
        )
    )
    watermarks = _compute_block_watermarks(
        transaction.after.read_ranges(BLOCKS, _get_unfinalized_ranges(progress))
    )
    transaction.replace(
        PROGRESS,
        _merge_progress_by_chain(
            progress.drop("open_from", "last_processed"), watermarks
        ),
    )
