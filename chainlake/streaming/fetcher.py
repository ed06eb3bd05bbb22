"""Ingest data from live nodes into the input tables, which the service and the other streams consume."""

import logging
import time
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from chainlake.functions.errors import MAX_ATTEMPTS
from chainlake.operators import indexer, rpc
from chainlake.operators.headers import chain_tips, current_headers
from chainlake.primitives.keyed import max_id_subquery
from chainlake.primitives.ranges import expand_ranges, within_ranges
from chainlake.primitives.running import with_dense_ids
from chainlake.sources.node import GET_BLOCK, GET_LOGS, GET_TIP, Nodes
from chainlake.sources.schemas import HEIGHT_KEY
from chainlake.sources.scratch import materialize, pin, scratch_scope
from chainlake.sources.tables import (
    append_to_table,
    create_missing_tables,
    read_feed,
    read_table,
    read_tables,
)
from chainlake.streaming.runner import Polling

log = logging.getLogger(__name__)

# Number of blocks to refetch below a conflicting height in each iteration.
LOOKBACK_BLOCKS = 16


def fetch_from_nodes(
    spark: SparkSession,
    data_dir: str,
    nodes: Nodes = Nodes(),
    polling: Polling | None = None,
) -> DataFrame:
    """Fetch and store the headers and logs needed by the next index run. Return each chain's ingested tip."""
    create_missing_tables(spark, data_dir)
    failures = 0
    while True:
        try:
            with scratch_scope(spark):
                _catch_up(spark, data_dir, nodes)
            failures = 0
        except (OSError, Py4JJavaError, PySparkException):
            if polling is None:
                raise
            log.exception(
                "fetching failed, %d times in a row now", failures := failures + 1
            )
        if polling is None or polling.stop.wait(polling.pause_after(failures)):
            return chain_tips(read_table(spark, data_dir, "raw_blocks"))


def _catch_up(spark: SparkSession, data_dir: str, nodes: Nodes) -> None:
    """Backfill missing heights up to each chain's tip, then refetch around conflicts until no new heights remain."""
    settings, blocks = read_tables(spark, data_dir, "chain_settings", "stored_blocks")
    chains = settings.filter(col("chain_id").isin(list(nodes.urls)))
    tip_calls = chains.selectExpr(
        "chain_id", f"'{GET_TIP}' AS rpc_method", "bigint(NULL) AS asked_number"
    )
    tips = (
        rpc.parse_tips(_call_with_retries(nodes, tip_calls, data_dir))
        .filter("reason IS NULL")
        .selectExpr("chain_id", "tip AS number")
    )
    ranges = pin(indexer.resume_ranges(settings, blocks, tips))
    scan_ranges = ranges.selectExpr(
        "chain_id",
        f"greatest(range_start - 1 - {indexer.MAX_REORG_DEPTH}, 0) AS low",
        "tip AS high",
    )

    def filter_to_scan_ranges(df: DataFrame) -> DataFrame:
        return within_ranges(df, scan_ranges, "chain_id", "number")

    pending_heights = expand_ranges(
        ranges.selectExpr("chain_id", "range_start AS low", "tip AS high"), "number"
    )
    heights_to_fetch = attempted_heights = materialize(
        pending_heights.join(
            filter_to_scan_ranges(read_feed(spark, data_dir, "raw_blocks")),
            HEIGHT_KEY,
            "left_anti",
        )
    )
    while True:
        _fetch_and_land_blocks(nodes, heights_to_fetch, data_dir)
        headers = current_headers(
            filter_to_scan_ranges(read_feed(spark, data_dir, "raw_blocks"))
        )
        conflicts = indexer.find_conflicting_heights(
            filter_to_scan_ranges(blocks), headers
        )
        nearby_heights = conflicts.withColumn(
            "number", expr(f"explode(sequence(number - {LOOKBACK_BLOCKS}, number + 1))")
        )
        heights_to_fetch = materialize(
            filter_to_scan_ranges(nearby_heights)
            .distinct()
            .join(attempted_heights, HEIGHT_KEY, "left_anti")
        )
        if heights_to_fetch.isEmpty():
            return
        attempted_heights = attempted_heights.unionByName(heights_to_fetch)


def _fetch_and_land_blocks(nodes: Nodes, heights: DataFrame, data_dir: str) -> None:
    """Fetch and store headers and logs. Logs are written first so the indexer never mistakes a block for empty."""
    if heights.isEmpty():
        return
    methods = f"explode(array('{GET_BLOCK}', '{GET_LOGS}')) AS rpc_method"
    responses = _call_with_retries(
        nodes,
        heights.selectExpr("chain_id", methods, "number AS asked_number"),
        data_dir,
    )
    headers, logs = rpc.get_complete_blocks(responses)
    _append_with_ids(
        logs,
        data_dir,
        "raw_logs",
        "seq",
        ["chain_id", "block_number", "response_id", "position"],
    )
    _append_with_ids(
        headers, data_dir, "raw_blocks", "seq", ["chain_id", "number", "response_id"]
    )


def _call_with_retries(nodes: Nodes, calls: DataFrame, data_dir: str) -> DataFrame:
    """Execute RPC calls, retrying transient failures. Store and return the responses from every attempt."""
    attempts = []
    while len(attempts) < MAX_ATTEMPTS:
        if attempts:
            time.sleep(nodes.first_pause_seconds * 2 ** (len(attempts) - 1))
        attempts.append(
            _append_with_ids(
                materialize(nodes.call(calls)),
                data_dir,
                "rpc_responses",
                "response_id",
                rpc.CALL_KEY,
            )
        )
        calls = rpc.classify_responses(attempts[-1]).filter(rpc.IS_RETRYABLE)
        if calls.isEmpty():
            break
    else:
        log.warning(
            "ALERT: %d node calls failed %d times, and wait for the next poll",
            calls.count(),
            MAX_ATTEMPTS,
        )
    return reduce(DataFrame.unionByName, attempts)


def _append_with_ids(
    df: DataFrame, data_dir: str, table: str, id_column: str, order_by: list[str]
) -> DataFrame:
    """Append rows with sequential IDs that continue from the table's maximum, assigned in `order_by` order."""
    last_id = max_id_subquery(read_table(df.sparkSession, data_dir, table), id_column)
    rows_with_ids = materialize(with_dense_ids(df, id_column, order_by, last_id))
    append_to_table(rows_with_ids, data_dir, table)
    return rows_with_ids
