"""Reconcile the store with the node at heights that are not reprocessed on restart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by

from chainlake.operators import mutations
from chainlake.operators.audits import find_height_gaps
from chainlake.operators.logs import with_checksummed_addresses
from chainlake.sources.schemas import (
    BLOCK_KEY,
    HEIGHT_KEY,
    TRANSFER_ADDRESSES,
    TRANSFER_COLUMNS,
    TRANSFER_KEY,
)


def confirmed_headers(current_headers: DataFrame) -> DataFrame:
    """Return the current headers that the next header references as its parent. Only these may override the store."""
    parent_refs = current_headers.selectExpr(
        "number - 1 AS number", "chain_id", "parent_hash AS hash"
    )
    return current_headers.join(parent_refs, BLOCK_KEY, "left_semi")


def with_log_completeness(
    confirmed: DataFrame, completeness: DataFrame, log_arrays: DataFrame
) -> DataFrame:
    """Add `has_all_logs`. A block without logs is complete only if the node's latest response was an empty array."""
    latest_responses = log_arrays.groupBy(*HEIGHT_KEY).agg(
        max_by("is_empty", "response_id").alias("is_empty")
    )
    joined = confirmed.join(completeness, BLOCK_KEY, "left").join(
        latest_responses, HEIGHT_KEY, "left"
    )
    return joined.selectExpr(
        *confirmed.columns, "coalesce(has_all_logs, is_empty, false) AS has_all_logs"
    )


def unsynced_ranges(height_bounds: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Return the height ranges with no confirmed header, between each chain's `low` and `high` inclusive."""
    sentinels = height_bounds.selectExpr(
        "explode(array(low - 1, high + 1)) AS number", "chain_id"
    )
    return find_height_gaps(
        confirmed.select(*HEIGHT_KEY)
        .union(sentinels)
        .withColumn("is_canonical", lit(True))
    )


def find_diverged_heights(blocks: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Return each `block_number` at which a canonical block differs from the confirmed header."""
    diverged = _with_confirmed_hash(blocks, confirmed).filter(
        "is_canonical AND hash != confirmed_hash"
    )
    return diverged.selectExpr("number AS block_number", "chain_id")


def sync_blocks(
    blocks: DataFrame, confirmed: DataFrame, last_id: Column, now: Column
) -> DataFrame:
    """Upsert each confirmed header as the only canonical block at its height, marked processed if `has_all_logs`."""
    upserted = _with_confirmed_hash(
        mutations.upsert_blocks(blocks, confirmed, last_id, now), confirmed
    )
    retracted = mutations.mark_non_canonical(
        upserted, "is_canonical AND hash != confirmed_hash", now
    )
    return mutations.mark_processed(
        retracted, "hash = confirmed_hash AND has_all_logs", now
    ).select(*blocks.columns)


def transfer_changes(
    node_transfers: DataFrame,
    matched_transfers: DataFrame,
    diverged_transfers: DataFrame,
    now: Column,
) -> DataFrame:
    """Return the new state of each transfer that must be 'inserted', 'corrected' or 'retracted'.

    `node_transfers` has one decoded transfer per key. `matched_transfers` holds the stored transfers with the same
    keys, and `diverged_transfers` those at diverged heights. At any other height, a transfer missing from the node
    is kept, because nodes may omit logs.
    """
    values_expr = f"struct(block_number, value, {', '.join(f'lower({name})' for name in TRANSFER_ADDRESSES)})"
    stored = matched_transfers.selectExpr(
        *TRANSFER_KEY, f"{values_expr} AS stored", "is_canonical AS was_canonical"
    )
    changed = node_transfers.join(stored, TRANSFER_KEY, "left").filter(
        f"(was_canonical AND stored = {values_expr}) IS NOT TRUE"
    )
    upserts = with_checksummed_addresses(changed).selectExpr(
        *TRANSFER_COLUMNS,
        "true AS is_canonical",
        "CAST(NULL AS TIMESTAMP_NTZ) AS reorg_detected_at",
        "IF(stored IS NULL, 'inserted', 'corrected') AS action",
    )
    orphaned = diverged_transfers.filter("is_canonical").join(
        node_transfers, TRANSFER_KEY, "left_anti"
    )
    return upserts.unionByName(
        mutations.mark_non_canonical(orphaned, "true", now).withColumn(
            "action", lit("retracted")
        )
    )


def _with_confirmed_hash(blocks: DataFrame, confirmed: DataFrame) -> DataFrame:
    return blocks.join(
        confirmed.selectExpr(*HEIGHT_KEY, "hash AS confirmed_hash", "has_all_logs"),
        HEIGHT_KEY,
        "left",
    )
