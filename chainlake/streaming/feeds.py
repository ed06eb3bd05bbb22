"""Streaming jobs that deduplicate the input feeds and monitor delivery latency, transfer volume and RPC errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window

from chainlake.functions.times import hour_start
from chainlake.operators.logs import LOG_KEY, decode_transfer_logs, well_formed_logs
from chainlake.operators.monitoring import IS_NODE_CALL
from chainlake.primitives.keyed import DELETED, first_by
from chainlake.sources.layout import partition_by_time
from chainlake.sources.schemas import BLOCK_KEY, TRANSFER_KEY
from chainlake.sources.store import Store, Table, Transaction
from chainlake.sources.tables import stream_table
from chainlake.streaming.keyed_state import (
    KEY_HEIGHT_RANGES,
    lookup_existing_rows,
    key_spans,
)
from chainlake.streaming.runner import Polling, follow

MAX_LOG_DELAY_SECONDS = 60

CLEAN_LOGS = Table(
    "clean_logs",
    """chain_id BIGINT, block_hash STRING, log_index INT, first_seq BIGINT, block_number BIGINT, tx_hash STRING,
    address STRING, topics ARRAY<STRING>, data STRING""",
    LOG_KEY,
    "block_number",
)
# A row with a null `log_index` represents the block header.
ARRIVALS = Table(
    "arrivals",
    "number BIGINT, chain_id BIGINT, hash STRING, log_index INT, received_at TIMESTAMP_NTZ",
    position="number",
)
BLOCK_DELIVERY = Table(
    "block_delivery",
    """chain_id BIGINT, number BIGINT, hash STRING, header_at TIMESTAMP_NTZ, log_count BIGINT,
    complete_at TIMESTAMP_NTZ, state STRING""",
    BLOCK_KEY,
    "number",
)
FIRST_SEEN_TRANSFERS = Table(
    "first_sightings",
    """tx_hash STRING, log_index INT, chain_id BIGINT, block_number BIGINT, token_address STRING,
    received_at TIMESTAMP_NTZ, seq BIGINT""",
    TRANSFER_KEY,
    "block_number",
)
TOKEN_WINDOWS = Table(
    "token_windows",
    "token_address STRING, window_start TIMESTAMP_NTZ, transfer_count BIGINT, transaction_count BIGINT",
    ["token_address", "window_start"],
    split=partition_by_time("window_start", hours=24),
)
COUNTED_ATTEMPTS = Table(
    "counted_tries",
    "event_id BIGINT, chain_id BIGINT, event_time TIMESTAMP_NTZ",
    split=partition_by_time("event_time", hours=24),
)
ERROR_WINDOWS = Table(
    "error_windows",
    "chain_id BIGINT, window_start TIMESTAMP_NTZ, try_count BIGINT, error_count BIGINT",
    ["window_start", "chain_id"],
    split=partition_by_time("window_start", hours=7 * 24),
)


def stream_dedup_logs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Deduplicate the at-least-once log feed, keeping one row per well-formed log in each block."""
    logs = well_formed_logs(stream_table(spark, data_dir, "raw_logs")).drop(
        "received_at"
    )
    feed = {
        "logs": logs.withColumnRenamed("seq", "first_seq"),
        "spans": key_spans(logs, "block_hash"),
    }
    return follow(feed, Store(spark, store_dir), merge_logs, CLEAN_LOGS, polling)


def stream_block_log_join(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Match logs to block headers to detect delayed logs, missing logs and missing headers."""
    headers = stream_table(spark, data_dir, "raw_blocks").selectExpr(
        "number",
        "chain_id",
        "lower(hash) AS hash",
        "int(NULL) AS log_index",
        "received_at",
    )
    logs = well_formed_logs(stream_table(spark, data_dir, "raw_logs"))
    feed = headers.union(
        logs.select(
            "block_number", "chain_id", "block_hash", "log_index", "received_at"
        )
    )
    return follow(
        feed, Store(spark, store_dir), merge_arrivals, BLOCK_DELIVERY, polling
    )


def stream_token_windows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Count transfers and transactions per token in hourly windows, based on first arrival time."""
    transfers = decode_transfer_logs(stream_table(spark, data_dir, "raw_logs")).select(
        *TRANSFER_KEY, "block_number", "token_address", "received_at", "seq"
    )
    feed = {"transfers": transfers, "spans": key_spans(transfers)}
    return follow(
        feed, Store(spark, store_dir), merge_sightings, TOKEN_WINDOWS, polling
    )


def stream_rpc_error_rates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Compute RPC error rates over one-hour windows that slide every 15 minutes, to detect node outages."""
    feed = (
        stream_table(spark, data_dir, "run_events")
        .filter(IS_NODE_CALL)
        .select("event_id", "chain_id", "event_time", "kind")
    )
    windows = follow(feed, Store(spark, store_dir), merge_tries, ERROR_WINDOWS, polling)
    return windows.selectExpr("*", "error_count / try_count AS error_rate")


def merge_logs(transaction: Transaction, logs: DataFrame, spans: DataFrame) -> None:
    """Upsert logs that are new or were fetched earlier than the stored row with the same key."""
    transaction.add(KEY_HEIGHT_RANGES, spans)
    existing = lookup_existing_rows(transaction, CLEAN_LOGS, logs, LOG_KEY)
    existing_seqs = existing.selectExpr(*LOG_KEY, "first_seq AS seq")
    earliest = first_by(logs, LOG_KEY, "first_seq").join(existing_seqs, LOG_KEY, "left")
    transaction.add(
        CLEAN_LOGS,
        earliest.filter("(seq <= first_seq) IS NOT TRUE").drop("seq"),
        moved_from=existing,
    )


def merge_arrivals(transaction: Transaction, arrivals: DataFrame) -> None:
    """Recompute the delivery state of each block with a header or log in the batch."""

    def get_earliest_arrivals(df: DataFrame) -> DataFrame:
        return df.groupBy(*BLOCK_KEY, "log_index").agg(
            expr("min(received_at) AS received_at")
        )

    incoming = transaction.add(ARRIVALS, get_earliest_arrivals(arrivals))
    state_expr = f"""CASE
        WHEN header_at IS NULL THEN 'no_header' WHEN log_count = 0 THEN 'no_logs'
        WHEN complete_at > header_at + INTERVAL {MAX_LOG_DELAY_SECONDS} SECONDS THEN 'delayed' ELSE 'on_time' END"""
    blocks = (
        get_earliest_arrivals(
            incoming.unionByName(
                transaction.before.read_matching(ARRIVALS, incoming, BLOCK_KEY)
            )
        )
        .groupBy(*BLOCK_KEY)
        .agg(
            expr("min(IF(log_index IS NULL, received_at, NULL)) AS header_at"),
            expr("count(log_index) AS log_count"),
            expr("max(IF(log_index IS NULL, NULL, received_at)) AS complete_at"),
        )
    )
    transaction.add(BLOCK_DELIVERY, blocks.withColumn("state", expr(state_expr)))


def merge_sightings(
    transaction: Transaction, transfers: DataFrame, spans: DataFrame
) -> None:
    """Recount the batch's transactions and retract their old counts. A late duplicate can shift a transfer's window."""

    def count_by_window(df: DataFrame, sign: int) -> DataFrame:
        return df.groupBy(
            "token_address", hour_start("received_at").alias("window_start")
        ).agg(
            expr(f"{sign} * count(*) AS transfer_count"),
            expr(f"{sign} * count(DISTINCT tx_hash, chain_id) AS transaction_count"),
        )

    transaction.add(KEY_HEIGHT_RANGES, spans)
    existing = lookup_existing_rows(
        transaction, FIRST_SEEN_TRANSFERS, transfers, ["tx_hash", "chain_id"]
    )
    earliest = first_by(
        transfers.unionByName(existing), TRANSFER_KEY, "received_at", "seq"
    )
    upserted = transaction.add(FIRST_SEEN_TRANSFERS, earliest, moved_from=existing)
    windows = _compute_updated_totals(
        transaction,
        TOKEN_WINDOWS,
        count_by_window(upserted, 1).union(count_by_window(existing, -1)),
    )
    transaction.add(
        TOKEN_WINDOWS, windows.withColumn(DELETED, expr("transfer_count = 0"))
    )


def merge_tries(transaction: Transaction, tries: DataFrame) -> None:
    """Add each RPC attempt that has not been counted yet to the four sliding windows that contain it."""
    join_keys = ["event_id", "chain_id", "event_time"]
    counted = transaction.before.read_matching(COUNTED_ATTEMPTS, tries, join_keys)
    new_attempts = transaction.add(
        COUNTED_ATTEMPTS, tries.distinct().join(counted, join_keys, "left_anti")
    )
    deltas = (
        new_attempts.groupBy("chain_id", window("event_time", "1 hour", "15 minutes"))
        .agg(
            expr("count(*) AS try_count"),
            expr("count_if(kind = 'rpc_error') AS error_count"),
        )
        .selectExpr(
            "chain_id", "window.start AS window_start", "try_count", "error_count"
        )
    )
    transaction.add(
        ERROR_WINDOWS, _compute_updated_totals(transaction, ERROR_WINDOWS, deltas)
    )


def _compute_updated_totals(
    transaction: Transaction, table: Table, deltas: DataFrame
) -> DataFrame:
    """Sum `deltas` with the stored counters in `table` and return the new totals for the affected keys."""
    totals = (
        F.sum(name).alias(name) for name in deltas.columns if name not in table.key
    )
    return (
        deltas.unionByName(transaction.before.read_matching(table, deltas, table.key))
        .groupBy(*table.key)
        .agg(*totals)
    )
