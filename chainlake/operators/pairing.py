"""Pair block headers with the RPC responses that contain their complete logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from chainlake.operators.logs import decode_transfer_logs, with_checksummed_addresses
from chainlake.primitives.keyed import exact_sums, first_by, last_by, allow_skew_join
from chainlake.sources.schemas import (
    BLOCK_KEY,
    HEIGHT_KEY,
    TRANSFER_COLUMNS,
    TRANSFER_KEY,
)


def log_arrays(entries: DataFrame) -> DataFrame:
    """Aggregate the output of `rpc.parse_log_entries` to one row per log array, with the requested block `number`.

    `hash` identifies the block the array can complete. It is set only if all entries are valid and from that block.
    """
    is_valid_entry = "reason IS NULL AND block_number <=> asked_number"
    return (
        entries.filter(
            "asked_number IS NOT NULL AND (position IS NOT NULL OR reason = 'no_logs')"
        )
        .groupBy("response_id", "chain_id", col("asked_number").alias("number"))
        .agg(
            expr("count(position) = 0 AS is_empty"),
            expr(
                f"IF(every({is_valid_entry}) AND min(block_hash) = max(block_hash), min(block_hash), NULL) AS hash"
            ),
        )
    )


def pair_blocks_with_logs(headers: DataFrame, log_responses: DataFrame) -> DataFrame:
    """Pair each block with its first complete log response, and mark the latest header per height as canonical.

    An empty log array has no block hash. It completes the canonical block only if it is that height's latest array.
    """
    latest_headers = headers.groupBy(*HEIGHT_KEY).agg(
        F.max("response_id").alias("newest_id")
    )
    first_complete = log_responses.groupBy(*BLOCK_KEY).agg(
        F.min("response_id").alias("whole_id")
    )
    latest_logs = log_responses.groupBy(*HEIGHT_KEY).agg(
        expr("max_by(IF(is_empty, response_id, NULL), response_id) AS empty_id")
    )
    return (
        last_by(headers, BLOCK_KEY, "response_id")
        .join(first_complete, BLOCK_KEY, "left")
        .join(
            allow_skew_join(latest_headers.join(latest_logs, HEIGHT_KEY, "left")),
            HEIGHT_KEY,
        )
        .selectExpr(
            *BLOCK_KEY,
            "parent_hash",
            "block_time",
            "response_id = newest_id AS is_canonical",
            "least(whole_id, IF(is_canonical, empty_id, NULL)) AS completed_by",
        )
    )


def get_paired_transfers(blocks: DataFrame, logs: DataFrame) -> DataFrame:
    """Decode transfers from the responses chosen by `pair_blocks_with_logs`, keeping the first per key and response."""
    paired_responses = blocks.selectExpr(
        "completed_by AS response_id", "is_canonical"
    ).dropna()
    sequenced_logs = logs.withColumns(
        {"seq": struct("response_id", "position"), "received_at": lit(None)}
    )
    decoded = (
        decode_transfer_logs(sequenced_logs)
        .withColumn("response_id", col("seq.response_id"))
        .join(paired_responses, "response_id")
    )
    deduplicated = first_by(decoded, [*TRANSFER_KEY, "response_id"], "seq")
    return with_checksummed_addresses(
        deduplicated.select(*TRANSFER_COLUMNS, "block_hash", "is_canonical")
    )


def with_transfer_totals(blocks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add `is_processed`, the transfer count and the exact value sum to the output of `pair_blocks_with_logs`."""
    values = transfers.selectExpr(
        "block_number AS number", "chain_id", "block_hash AS hash", "value AS value_sum"
    )
    counts = values.groupBy(*BLOCK_KEY).agg(count("*").alias("transfer_count"))
    totals = counts.join(exact_sums(values, BLOCK_KEY, "value_sum"), BLOCK_KEY)
    flagged = blocks.withColumn("is_processed", expr("completed_by IS NOT NULL")).drop(
        "completed_by"
    )
    return flagged.join(totals, BLOCK_KEY, "left").fillna(
        {"transfer_count": 0, "value_sum": "0"}
    )


def unfinished_heights(blocks: DataFrame, log_responses: DataFrame) -> DataFrame:
    """Return the heights that have a node response but no processed canonical block.

    `reason` indicates what to refetch: 'header_missing' if only logs were received, 'logs_missing' if no response
    contained a log array, 'logs_of_other_block' if a complete array belongs to a competing block (so the header may
    also be stale), and 'logs_unusable' otherwise. `log_answers` counts the log arrays received so far.
    """
    response_counts = log_responses.groupBy(*HEIGHT_KEY).agg(
        expr("count(*) AS log_answers"), expr("count(hash) AS whole")
    )
    reason = """CASE
        WHEN hash IS NULL THEN 'header_missing' WHEN log_answers IS NULL THEN 'logs_missing'
        WHEN whole > 0 THEN 'logs_of_other_block' ELSE 'logs_unusable' END"""
    return (
        blocks.filter("is_canonical")
        .join(response_counts, HEIGHT_KEY, "full")
        .filter("is_processed IS NOT TRUE")
        .selectExpr(
            "chain_id",
            "number",
            "hash",
            f"{reason} AS reason",
            "ifnull(log_answers, 0) AS log_answers",
        )
    )
