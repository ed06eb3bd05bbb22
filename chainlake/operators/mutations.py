"""Mutations of the block and transfer tables, expressed as DataFrame transformations.

Unaffected rows pass through unchanged, so each function works on either a full table
or just the subset that a batch can affect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from chainlake.functions.checksum import checksummed
from chainlake.functions.times import from_unix_seconds
from chainlake.primitives.keyed import (
    generate_surrogate_ids,
    semi_join,
    allow_skew_join,
)
from chainlake.primitives.ranges import MAX_POSITION
from chainlake.primitives.running import RunningAggregate, with_running
from chainlake.sources.schemas import (
    BLOCK_KEY,
    TRANSFER_ADDRESSES,
    TRANSFER_COLUMNS,
    TRANSFER_KEY,
)

MAX_HASH_LENGTH = 66

# Columns added in schema version 2, with their default values for existing rows.
ADDED_COLUMNS = {"blocks": ("status", "PENDING"), "transfers": ("token_address", "")}

_CORRECTED_COLUMNS = ("hash", "number", "parent_hash", "block_time")


def upsert_blocks(
    blocks: DataFrame, headers: DataFrame, last_id: Column, now: Column
) -> DataFrame:
    """Upsert headers, which must be lowercase and unique by key. New blocks get ids above `last_id`. See `_upsert`."""
    incoming = headers.select(
        *BLOCK_KEY,
        generate_surrogate_ids(BLOCK_KEY, last_id).alias("id"),
        "parent_hash",
        from_unix_seconds("unix_time").alias("block_time"),
        now.alias("created_at"),
        lit("PENDING").alias("status"),
    )
    return _upsert(blocks, incoming, BLOCK_KEY)


def upsert_transfers(transfers: DataFrame, decoded: DataFrame) -> DataFrame:
    """Upsert decoded transfers, which must be unique by key, and checksum inserted addresses. See `_upsert`."""
    merged = _upsert(transfers, decoded.select(*TRANSFER_COLUMNS), TRANSFER_KEY)
    # Checksum after the join: Spark loses the key partitioning across a Python UDF, so doing it first adds a shuffle.
    new_addresses = {
        f"new_{name}": expr(f"IF(action = 'inserted', {name}, NULL)")
        for name in TRANSFER_ADDRESSES
    }
    with_checksums = merged.withColumns(new_addresses).withColumn(
        "spelled", checksummed(*new_addresses)
    )
    addresses = {
        name: coalesce(f"spelled.new_{name}", name) for name in TRANSFER_ADDRESSES
    }
    return with_checksums.withColumns(addresses).select(*merged.columns)


def _upsert(existing: DataFrame, incoming: DataFrame, key_cols: list[str]) -> DataFrame:
    """Insert rows with new keys and mark matched rows as canonical again, preserving their original values.

    Adds `action`: 'inserted', 'matched' or 'untouched'.
    """
    value_cols = [name for name in incoming.columns if name not in key_cols]
    merge_exprs = {
        name: f"IF(is_stored, {name}, fresh.{name})" for name in value_cols
    } | {
        "is_canonical": "fresh IS NOT NULL OR is_canonical",
        "reorg_detected_at": "IF(fresh IS NULL, reorg_detected_at, NULL)",
    }
    return (
        existing.selectExpr("*", "true AS is_stored")
        .join(
            incoming.selectExpr(*key_cols, f"struct({', '.join(value_cols)}) AS fresh"),
            key_cols,
            "full",
        )
        .selectExpr(
            *(f"{merge_exprs.get(name, name)} AS {name}" for name in existing.columns),
            "CASE WHEN fresh IS NULL THEN 'untouched' WHEN is_stored THEN 'matched' ELSE 'inserted' END AS action",
        )
    )


def mark_non_canonical(df: DataFrame, condition: str, detected_at: Column) -> DataFrame:
    """Soft rollback: mark rows matching `condition` as non-canonical, including finalized rows."""
    is_affected = expr(condition)
    return df.withColumns(
        {
            "is_canonical": when(is_affected, False).otherwise(col("is_canonical")),
            "reorg_detected_at": when(is_affected, detected_at).otherwise(
                col("reorg_detected_at")
            ),
        }
    )


def mark_processed(blocks: DataFrame, condition: str, now: Column) -> DataFrame:
    """Set `processed_at` on blocks matching `condition`, canonical or not, unless it is already set."""
    return blocks.withColumn(
        "processed_at", coalesce("processed_at", when(expr(condition), now))
    )


def mark_blocks_processed(
    blocks: DataFrame, block_keys: DataFrame, now: Column
) -> DataFrame:
    """Set `processed_at` on the blocks in `block_keys`, which must not contain duplicates."""
    flagged = blocks.join(
        block_keys.selectExpr(*BLOCK_KEY, "true AS is_listed"), BLOCK_KEY, "left"
    )
    return mark_processed(flagged, "is_listed", now).select(*blocks.columns)


def is_finalizable(bound: str) -> Column:
    """Check whether finalizing up to `bound` changes a block. Never true for a bound below 1 or a null status."""
    return expr(
        f"{bound} > 0 AND number <= {bound} AND is_canonical AND status != 'FINALIZED'"
    )


def finalize(blocks: DataFrame, bound: str) -> DataFrame:
    return blocks.withColumn(
        "status", when(is_finalizable(bound), "FINALIZED").otherwise(col("status"))
    )


def rollback_times(
    blocks: DataFrame, transfers: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the time of the latest queued rollback affecting each `height`, as `rolled_back_at`."""
    rollbacks = edits.filter("op = 'rollback_above' AND number IS NOT NULL")
    heights = (
        blocks.selectExpr("chain_id", "number AS height")
        .unionByName(transfers.selectExpr("chain_id", "block_number AS height"))
        .unionByName(
            rollbacks.selectExpr(
                "chain_id", "number AS height", "edit_id", "requested_at"
            ),
            allowMissingColumns=True,
        )
        .groupBy("height", "chain_id")
        .agg(
            expr("max(edit_id) AS edit_id"),
            expr("max_by(requested_at, edit_id) AS requested_at"),
        )
    )
    latest_rollback = RunningAggregate(
        "max",
        "IF(edit_id IS NULL, NULL, struct(edit_id, requested_at))",
        include_current=False,
    )
    affected = with_running(
        heights, ["chain_id"], ["height"], cut=latest_rollback
    ).filter("cut IS NOT NULL")
    return affected.selectExpr(
        "height", "chain_id", "cut.requested_at AS rolled_back_at"
    )


def apply_soft_rollbacks(
    df: DataFrame, height_col: str, rollbacks: DataFrame
) -> DataFrame:
    """Mark rows as non-canonical where `height_col` matches a height from `rollback_times`."""
    joined = df.join(
        rollbacks.withColumnRenamed("height", height_col),
        [height_col, "chain_id"],
        "left",
    )
    return mark_non_canonical(
        joined, "rolled_back_at IS NOT NULL", col("rolled_back_at")
    ).select(*df.columns)


def hard_rollback_ranges(edits: DataFrame) -> DataFrame:
    """Return the inclusive height range [`low`, `high`] deleted by each chain's queued hard rollbacks."""
    rollbacks = edits.filter(f"op = 'delete_above' AND number < {MAX_POSITION}")
    return rollbacks.groupBy("chain_id").agg(
        expr("min(number) + 1 AS low"), lit(MAX_POSITION).alias("high")
    )


def apply_hard_rollbacks(
    df: DataFrame, height_col: str, ranges: DataFrame
) -> DataFrame:
    """Drop rows whose `height_col` falls in a range from `hard_rollback_ranges`."""
    return (
        df.join(ranges, "chain_id", "left")
        .filter(f"({height_col} >= low) IS NOT TRUE")
        .select(*df.columns)
    )


def blocks_to_delete(blocks: DataFrame, edits: DataFrame) -> DataFrame:
    """Return blocks matching queued deletes by id or exact hash. A block that matches both appears twice."""
    by_id = edits.filter("op = 'delete_by_id'").withColumnRenamed("block_id", "id")
    by_hash = edits.filter("op = 'delete_by_hash'")
    return semi_join(blocks, by_id, ["id", "chain_id"]).union(
        semi_join(blocks, by_hash, ["hash", "chain_id"])
    )


def validate_corrections(blocks: DataFrame, edits: DataFrame) -> DataFrame:
    """Validate queued updates and assign each a `verdict`.

    An update is 'invalid' if a value is missing or a hash is too long, and 'unmatched' if its block does not exist.
    All but the latest valid update of a block are 'superseded'. The latest is 'refused' if its hash and number
    conflict with another block or with an earlier update. Otherwise it is 'updated'.
    """
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ("block_id", *_CORRECTED_COLUMNS)
    )
    updates = edits.filter("op = 'update'").selectExpr(
        "edit_id",
        "chain_id",
        "block_id",
        *_CORRECTED_COLUMNS,
        f"{is_complete} AND greatest(length(hash), length(parent_hash)) <= {MAX_HASH_LENGTH} AS is_valid",
    )
    target_key = ["block_id", "chain_id"]
    latest_updates = (
        updates.filter("is_valid")
        .groupBy(*target_key)
        .agg(
            *(
                expr(f"max_by({name}, edit_id) AS {name}")
                for name in ("edit_id", "hash", "number")
            )
        )
        .join(blocks.selectExpr("id AS block_id", "chain_id"), target_key, "left_semi")
    )
    requested_keys = latest_updates.groupBy(*BLOCK_KEY).agg(
        expr("min(edit_id) AS first_claim")
    )
    existing_keys = (
        blocks.join(requested_keys, BLOCK_KEY, "left_semi")
        .groupBy(*BLOCK_KEY)
        .agg(expr("min(id) AS first_owner"), expr("max(id) AS last_owner"))
    )
    has_conflict = "coalesce(first_owner != block_id OR last_owner != block_id, first_claim != edit_id)"
    conflict_checks = latest_updates.join(
        allow_skew_join(requested_keys.join(existing_keys, BLOCK_KEY, "left")),
        BLOCK_KEY,
    ).selectExpr(
        *target_key, "edit_id AS counting_edit", f"{has_conflict} AS is_refused"
    )
    verdict = """CASE
        WHEN NOT is_valid THEN 'invalid' WHEN counting_edit IS NULL THEN 'unmatched'
        WHEN counting_edit != edit_id THEN 'superseded' WHEN is_refused THEN 'refused' ELSE 'updated' END"""
    return updates.join(
        allow_skew_join(conflict_checks), target_key, "left"
    ).selectExpr("edit_id", *target_key, *_CORRECTED_COLUMNS, f"{verdict} AS verdict")


def correct_blocks(blocks: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the output of `validate_corrections`. Adds `outcome` and the `edit_id` that determined it."""
    latest_updates = corrections.filter("verdict IN ('updated', 'refused')").selectExpr(
        "block_id AS id",
        "edit_id",
        "verdict",
        f"struct({', '.join(_CORRECTED_COLUMNS)}) AS fix",
    )
    update_exprs = {
        name: f"IF(verdict = 'updated', fix.{name}, {name}) AS {name}"
        for name in _CORRECTED_COLUMNS
    }
    return blocks.join(latest_updates, "id", "left").selectExpr(
        *(update_exprs.get(name, name) for name in blocks.columns),
        "coalesce(verdict, 'untouched') AS outcome",
        "edit_id",
    )


def find_missing_tokens(transfers: DataFrame, decoded: DataFrame) -> DataFrame:
    """Look up missing token addresses in the decoded logs. A transfer is 'repaired' if its logs agree on one."""
    join_key = [*TRANSFER_KEY, "block_number"]
    missing = transfers.filter("token_address = ''").select(*join_key)
    candidates = (
        semi_join(decoded, missing, join_key)
        .groupBy(*join_key)
        .agg(
            expr("min(token_address) AS lowest"), expr("max(token_address) AS highest")
        )
    )
    outcome = "CASE WHEN lowest IS NULL THEN 'not_found' WHEN lowest = highest THEN 'repaired' ELSE 'ambiguous' END"
    return (
        missing.join(candidates, join_key, "left")
        .withColumn("spelled", checksummed("lowest"))
        .selectExpr(
            "chain_id",
            "tx_hash",
            "log_index",
            "block_number",
            "IF(lowest = highest, spelled.lowest, '') AS token_address",
            f"{outcome} AS outcome",
        )
    )


def backfill_tokens(transfers: DataFrame, token_lookups: DataFrame) -> DataFrame:
    """Backfill `token_address` from the 'repaired' rows of `find_missing_tokens`."""
    repaired = token_lookups.filter("outcome = 'repaired'").selectExpr(
        *TRANSFER_KEY, "token_address AS found"
    )
    backfilled = transfers.join(repaired, TRANSFER_KEY, "left").withColumn(
        "token_address", coalesce("found", "token_address")
    )
    return backfilled.select(*transfers.columns)
