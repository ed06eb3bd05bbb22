"""Data quality checks for the stored tables, the journal and the feeds. Each returns no rows for valid data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower

from chainlake.operators.headers import current_hashes, filter_logs_by_blocks
from chainlake.operators.indexer import last_processed
from chainlake.operators.journal import REQUIRED_ARGUMENTS
from chainlake.operators.logs import decode_transfer_logs
from chainlake.operators.mutations import MAX_HASH_LENGTH
from chainlake.primitives.keyed import first_by, semi_join, allow_skew_join
from chainlake.primitives.ranges import bounding_ranges, within_ranges
from chainlake.primitives.running import RunningAggregate, with_running
from chainlake.sources.schemas import (
    BLOCK_KEY,
    HEIGHT_KEY,
    TRANSFER_ADDRESSES,
    TRANSFER_HEIGHT_KEY,
    TRANSFER_KEY,
)
from chainlake.sources.scratch import materialize, pin


def find_height_gaps(blocks: DataFrame) -> DataFrame:
    """Return the height ranges with no canonical block, between each chain's lowest and highest canonical blocks."""
    heights = blocks.filter("is_canonical").select(*HEIGHT_KEY).distinct()
    return (
        with_running(
            heights,
            ["chain_id"],
            ["number"],
            below=RunningAggregate("max", "number", include_current=False),
        )
        .filter("below < number - 1")
        .selectExpr(
            "chain_id",
            "below + 1 AS gap_start",
            "number - 1 AS gap_end",
            "number - below - 1 AS missing_count",
        )
    )


def check_block_integrity(blocks: DataFrame) -> DataFrame:
    """Return one row per block and `problem`: a duplicate canonical height, a broken parent link, or invalid flags."""
    canonical = blocks.filter("is_canonical")
    height_counts = canonical.groupBy(*HEIGHT_KEY).count()
    conflicting_blocks = semi_join(
        canonical, height_counts.filter("count > 1"), HEIGHT_KEY
    )
    parents = canonical.selectExpr(
        "number + 1 AS number", "chain_id", "lower(hash) AS link"
    )
    unlinked_blocks = (
        canonical.withColumn("link", lower("parent_hash"))
        .join(parents, parents.columns, "left_anti")
        .join(
            height_counts.selectExpr("number + 1 AS number", "chain_id"),
            HEIGHT_KEY,
            "left_semi",
        )
    )
    flag_problems_expr = """explode(array(
        IF(status = 'FINALIZED' AND NOT is_canonical, 'finalized_rolled_back', NULL),
        IF(is_canonical IS NULL, 'null_flag', NULL),
        IF(status IN ('PENDING', 'FINALIZED'), NULL, 'bad_status')))"""

    def select_problems(df: DataFrame, problem_expr: str) -> DataFrame:
        return df.selectExpr(
            "id", f"{problem_expr} AS problem", "chain_id", "number"
        ).filter("problem IS NOT NULL")

    return (
        select_problems(conflicting_blocks, "'rival_canonical'")
        .union(select_problems(unlinked_blocks, "'broken_link'"))
        .union(select_problems(blocks, flag_problems_expr))
    )


def find_unprocessed_blocks(blocks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return canonical blocks never marked as processed. A restart skips those below the last processed height."""
    unprocessed_blocks = blocks.filter("is_canonical AND processed_at IS NULL")
    transfer_counts = (
        transfers.filter("is_canonical")
        .groupBy(col("block_number").alias("number"), "chain_id")
        .count()
    )
    return (
        unprocessed_blocks.join(transfer_counts, HEIGHT_KEY, "left")
        .join(pin(last_processed(blocks)), "chain_id", "left")
        .selectExpr(
            "id",
            "chain_id",
            "number",
            "hash",
            "coalesce(count, 0) AS saved_transfers",
            "(last_processed >= number) IS TRUE AS skipped_by_restart",
        )
    )


def find_orphan_transfers(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return canonical transfers without a canonical block, with `reason` 'no_block' or 'block_not_canonical'."""
    heights = blocks.groupBy(col("number").alias("block_number"), "chain_id").agg(
        expr("bool_or(is_canonical IS TRUE) AS has_canonical")
    )
    return (
        transfers.filter("is_canonical")
        .join(allow_skew_join(heights), TRANSFER_HEIGHT_KEY, "left")
        .filter("has_canonical IS NOT TRUE")
        .selectExpr(
            "chain_id",
            "tx_hash",
            "log_index",
            "block_number",
            "IF(has_canonical IS NULL, 'no_block', 'block_not_canonical') AS reason",
        )
    )


def find_duplicate_keys(raw_logs: DataFrame) -> DataFrame:
    """Return transfer keys delivered more than once. Duplicates conflict if they differ in payload or height."""
    # Pre-filter on the key columns alone, so that most logs skip the distinct counts.
    duplicate_keys = (
        raw_logs.groupBy(lower("tx_hash").alias("tx_hash"), "log_index", "chain_id")
        .count()
        .filter("count > 1")
    )
    return (
        semi_join(
            decode_transfer_logs(raw_logs),
            materialize(duplicate_keys.drop("count")),
            TRANSFER_KEY,
        )
        .groupBy("chain_id", "tx_hash", "log_index")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT seq) AS fetch_count"),
            expr("count(DISTINCT block_number, block_hash) AS block_count"),
            expr(
                "count(DISTINCT token_address, from_address, to_address, value) AS payload_count"
            ),
            expr("min(block_number) != max(block_number) AS is_conflict"),
        )
        .filter("row_count > 1")
        .withColumn("is_conflict", expr("is_conflict OR payload_count > 1"))
    )


def find_constraint_violations(calls: DataFrame) -> DataFrame:
    """Return one row per journaled call and invalid argument, flagged as 'null', 'too_long' or 'not_numeric'."""
    rules = {
        "hash": f"WHEN length(hash) > {MAX_HASH_LENGTH} THEN 'too_long'",
        "parent_hash": f"WHEN length(parent_hash) > {MAX_HASH_LENGTH} THEN 'too_long'",
        "value": r"WHEN NOT value RLIKE r'\A[0-9]+\z' THEN 'not_numeric'",
    }

    def build_check(column: str) -> str:
        ops = ", ".join(
            f"'{op}'"
            for op, required in REQUIRED_ARGUMENTS.items()
            if column in required
        )
        violation_expr = f"CASE WHEN op NOT IN ({ops}) THEN NULL WHEN {column} IS NULL THEN 'null' {rules.get(column, '')} END"
        return f"'{column}', {violation_expr}"

    columns = sorted(set().union(*REQUIRED_ARGUMENTS.values()))
    checks_expr = f"stack({len(columns)}, {', '.join(map(build_check, columns))}) AS (column_name, violation)"
    violations = calls.selectExpr("seq", "chain_id", "op", checks_expr).filter(
        "violation IS NOT NULL"
    )
    return violations.select(
        "seq", "column_name", "chain_id", "op", "violation"
    ).distinct()


def reconcile_store_with_node(
    blocks: DataFrame, transfers: DataFrame, headers: DataFrame, raw_logs: DataFrame
) -> DataFrame:
    """Return transfers that differ between store and node, in processed canonical blocks still current on the node."""
    join_keys = [*TRANSFER_KEY, "block_number"]
    processed_blocks = blocks.filter(
        "is_canonical AND processed_at IS NOT NULL"
    ).selectExpr(*HEIGHT_KEY, "lower(hash) AS hash")
    common_blocks = materialize(
        current_hashes(headers).join(processed_blocks, BLOCK_KEY, "left_semi")
    )
    height_ranges = pin(bounding_ranges(common_blocks, "chain_id", "number"))
    raw_logs, transfers = (
        within_ranges(df, height_ranges, "chain_id", "block_number")
        for df in (raw_logs, transfers)
    )
    node_transfers = first_by(
        filter_logs_by_blocks(decode_transfer_logs(raw_logs), common_blocks).drop(
            "block_hash", "received_at"
        ),
        join_keys,
        "seq",
    )
    store_transfers = (
        transfers.filter("is_canonical")
        .join(
            common_blocks.selectExpr("number AS block_number", "chain_id"),
            TRANSFER_HEIGHT_KEY,
            "left_semi",
        )
        .withColumns({name: lower(name) for name in ("tx_hash", *TRANSFER_ADDRESSES)})
    )
    finding_expr = """CASE
        WHEN store.value IS NULL THEN 'missing_in_store'
        WHEN node.value IS NULL THEN 'missing_at_node'
        WHEN store.from_address != node.from_address OR store.to_address != node.to_address
            OR store.value != node.value OR store.token_address NOT IN ('', node.token_address) THEN 'differs'
        END"""
    return (
        store_transfers.alias("store")
        .join(node_transfers.alias("node"), join_keys, "full")
        .selectExpr(
            "chain_id",
            "block_number",
            "tx_hash",
            "log_index",
            f"{finding_expr} AS finding",
        )
        .filter("finding IS NOT NULL")
        .distinct()
    )


def find_log_index_gaps(logs: DataFrame) -> DataFrame:
    """Return blocks whose well-formed logs have gaps in the log index, using bitmaps of 64 indexes per word."""
    block_key = ["chain_id", "block_number", "block_hash"]
    # The last index of a bitmap word also emits the next word, so that a gap right after a full word is detected.
    word_expr = "explode(sequence(shiftright(log_index, 6), int(shiftright(log_index + 1L, 6)))) AS word"
    first_gap_expr = (
        "word * 64L + bit_count(bits & ~IF(bits = 9223372036854775807, 0, bits + 1))"
    )
    return (
        logs.filter("log_index >= 0")
        .selectExpr(*block_key, "log_index", word_expr)
        .groupBy(*block_key, "word")
        .agg(
            expr(
                "bit_or(IF(word = shiftright(log_index, 6), shiftleft(1L, log_index & 63), 0)) AS bits"
            ),
            expr("max(log_index) AS max_index"),
        )
        .groupBy(*block_key)
        .agg(
            expr("sum(bit_count(bits)) AS log_count"),
            expr("max(max_index) AS max_index"),
            expr("max(max_index) + 1L - sum(bit_count(bits)) AS missing_count"),
            expr(
                f"IF(min(word) > 0, 0, min(IF(bits = -1, NULL, {first_gap_expr}))) AS first_missing"
            ),
        )
        .filter("missing_count > 0")
        .withColumn("first_missing", expr("int(first_missing)"))
    )


def find_double_counted_payments(transfers: DataFrame) -> DataFrame:
    """Return identical payments within a transaction that are stored under multiple log indexes."""
    payment_columns = (
        lower(name).alias(name) for name in ("tx_hash", *TRANSFER_ADDRESSES)
    )
    return (
        transfers.groupBy("chain_id", *payment_columns, "value")
        .agg(
            expr("count(*) AS copy_count"),
            expr("count_if(is_canonical) AS canonical_count"),
            expr("min(block_number) AS first_block"),
            expr("max(block_number) AS last_block"),
        )
        .filter("copy_count > 1")
        .selectExpr("*", "canonical_count > 1 AS is_double_counted")
    )
