"""Build the service's operational log records, as rows with the columns of both `run_events` and `tip_polls`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chainlake.operators.indexer import indexed_ranges
from chainlake.primitives.keyed import union_by_name
from chainlake.primitives.ranges import expand_ranges, within_ranges
from chainlake.sources.schemas import TRANSFER_HEIGHT_KEY
from chainlake.sources.scratch import materialize_observed

# Sort keys that put the records of one commit in chronological order.
RECORD_ORDER = ["step", "call_id", "chain_id", "height"]

_DETAIL_COLUMN_TYPES = {
    "kind": "STRING",
    "height": "BIGINT",
    "operation": "STRING",
    "call_id": "BIGINT",
    "duration_s": "DOUBLE",
    "message": "STRING",
    "poller": "STRING",
    "tip": "BIGINT",
}


def run_id(started_at: datetime) -> int:
    """Return the ID of a service run: its start time in epoch microseconds."""
    return round(started_at.timestamp() * 1e6)


def build_run_records(report: DataFrame, logs: DataFrame) -> list[DataFrame]:
    """Build the reorg and processed-block records for an index run.

    All blocks of all chains are processed together, so the run's duration is allocated in proportion to each
    block's work: one header plus the logs at its height. The block durations sum to the run's duration.
    """
    reorg_records = _build_records(
        report.filter("ancestor_search IS NOT NULL"),
        col("run_at"),
        kind="'reorg'",
        height="range_start",
    )
    if report.filter("blocks_indexed > 0").isEmpty():
        return [reorg_records]
    ranges = indexed_ranges(report)
    log_counts = (
        within_ranges(logs, ranges, "chain_id", "block_number")
        .groupBy(*TRANSFER_HEIGHT_KEY)
        .count()
    )
    blocks = expand_ranges(ranges, "block_number").join(
        log_counts, TRANSFER_HEIGHT_KEY, "left"
    )
    blocks, metrics = materialize_observed(
        blocks.selectExpr("*", "1 + ifnull(count, 0) AS work"), work=F.sum("work")
    )
    timed_blocks = blocks.join(
        report.select("chain_id", "run_at", "duration_s"), "chain_id"
    )
    duration_expr = f"duration_s * work / {metrics['work']}"
    return [
        reorg_records,
        _build_records(
            timed_blocks,
            col("run_at"),
            kind="'processed'",
            height="block_number",
            duration_s=duration_expr,
        ),
    ]


def build_cycle_records(
    responses: DataFrame,
    run_records: Sequence[list[DataFrame]],
    report: DataFrame,
    started_at: datetime,
    now: Column,
    duration_s: float,
) -> DataFrame:
    """Build a cycle's records from its RPC responses, `build_run_records` output, tip polls and duration.

    Responses received before the service started are timestamped with `started_at`.
    """
    arrival_time = expr(
        f"greatest(received_at, TIMESTAMP_NTZ '{started_at:%Y-%m-%d %H:%M:%S.%f}')"
    )
    kind_expr = "IF(outcome IN ('ok', 'empty'), 'rpc_ok', 'rpc_error')"
    record_dfs = [
        _build_records(
            responses,
            arrival_time,
            kind=kind_expr,
            operation="rpc_method",
            call_id="response_id",
            message="message",
        ),
        *(df for run in run_records for df in run),
        _build_records(report, now, poller="'indexer'", tip="tip"),
        _build_records(report, now, poller="'finalizer'", tip="tip"),
        _build_records(report, now, kind="'cycle'", duration_s=f"{duration_s}D"),
    ]
    return union_by_name(
        *(df.withColumn("step", lit(step)) for step, df in enumerate(record_dfs))
    )


def build_stop_records(chains: DataFrame, now: Column) -> DataFrame:
    return _build_records(chains, now, kind="'stop'").withColumn("step", lit(0))


def _build_records(df: DataFrame, event_time: Column, **details: str) -> DataFrame:
    columns = (
        expr(f"CAST({details.get(name, 'NULL')} AS {dtype}) AS {name}")
        for name, dtype in _DETAIL_COLUMN_TYPES.items()
    )
    return df.select(
        "chain_id",
        event_time.alias("event_time"),
        event_time.alias("polled_at"),
        *columns,
    )
