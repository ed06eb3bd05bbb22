"""Table maintenance outside indexing runs: upserts, manual edits, backfills and schema migration."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from chainlake.functions.times import utc_now
from chainlake.operators import mutations
from chainlake.operators.headers import chain_tips, distinct_blocks
from chainlake.operators.logs import decode_transfer_logs
from chainlake.operators.settings import with_settings
from chainlake.primitives.concurrency import run_concurrently
from chainlake.primitives.keyed import first_by, max_id_subquery, semi_join, upsert_rows
from chainlake.sources.schemas import TRANSFER_COLUMNS, TRANSFER_KEY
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
    read_table,
    read_tables,
    read_with_default,
    seeded_store,
)

STORED_TABLES = {"blocks": BLOCKS, "transfers": TRANSFERS}
CORRECTION_VERDICTS = Table(
    "correction_verdicts",
    "edit_id BIGINT, chain_id BIGINT, block_id BIGINT, verdict STRING",
)


def upsert_blocks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all fetched headers into the block table and return it with the `action` taken on each row."""
    headers = distinct_blocks(read_table(spark, data_dir, "raw_blocks"))
    with seeded_store(spark, store_dir, data_dir, BLOCKS).transaction() as transaction:
        max_id = max_id_subquery(transaction.before.read(BLOCKS))
        now = utc_now()
        merged = _upsert_batch(
            transaction,
            BLOCKS,
            headers,
            lambda df: mutations.upsert_blocks(df, headers, max_id, now),
        )
    state_columns = (
        "processed_at",
        "is_canonical",
        "reorg_detected_at",
        "status",
        "action",
    )
    return merged.select(
        "chain_id", "hash", "number", "id", "parent_hash", "block_time", *state_columns
    )


def upsert_transfers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all fetched transfers into the transfer table and return it with the `action` taken on each row."""
    decoded = decode_transfer_logs(read_table(spark, data_dir, "raw_logs")).select(
        *TRANSFER_COLUMNS, "seq"
    )
    deduplicated = first_by(decoded, TRANSFER_KEY, "seq")
    with seeded_store(
        spark, store_dir, data_dir, TRANSFERS
    ).transaction() as transaction:
        batch = (
            materialize(deduplicated)
            if transaction.before.holds(TRANSFERS)
            else deduplicated
        )
        return _upsert_batch(
            transaction,
            TRANSFERS,
            batch,
            lambda df: mutations.upsert_transfers(df, batch),
        )


def apply_block_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply queued block updates that satisfy the table's constraints. Rejection reasons go to CORRECTION_VERDICTS."""
    edits = read_table(spark, data_dir, "block_edits")
    with seeded_store(spark, store_dir, data_dir, BLOCKS).transaction() as transaction:
        blocks = transaction.before.read(BLOCKS)
        verdicts = transaction.replace(
            CORRECTION_VERDICTS, mutations.validate_corrections(blocks, edits)
        )
        transaction.update(
            BLOCKS,
            lambda df: mutations.correct_blocks(df, verdicts),
            affected=lambda: semi_join(
                blocks, verdicts.selectExpr("block_id AS id"), ["id"]
            ),
            removes_keys=True,
        )
    corrected = mutations.correct_blocks(blocks, verdicts)
    return corrected.select(
        "id",
        "chain_id",
        "hash",
        "number",
        "parent_hash",
        "block_time",
        "outcome",
        "edit_id",
    )


def delete_blocks_by_key(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply queued block deletes by id or hash and return the remaining blocks."""
    edits = read_table(spark, data_dir, "block_edits")
    store = seeded_store(spark, store_dir, data_dir, BLOCKS)
    with store.transaction() as transaction:
        to_delete = mutations.blocks_to_delete(transaction.before.read(BLOCKS), edits)
        transaction.update(
            BLOCKS,
            lambda df: df.join(to_delete, "id", "left_anti"),
            affected=to_delete.distinct,
            removes_keys=True,
        )
    return store.read(BLOCKS)


def truncate_above_height(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Hard rollback: atomically delete blocks and transfers above the queued heights. Return the remaining rows."""
    rollback_ranges = pin(
        mutations.hard_rollback_ranges(read_table(spark, data_dir, "block_edits"))
    )
    store = seeded_store(spark, store_dir, data_dir, BLOCKS, TRANSFERS)
    with store.transaction() as transaction:

        def truncate(table: Table) -> None:
            transaction.update(
                table,
                lambda df: mutations.apply_hard_rollbacks(
                    df, table.position, rollback_ranges
                ),
                affected=lambda: transaction.before.read_ranges(table, rollback_ranges),
                removes_keys=True,
            )

        run_concurrently(spark, lambda: truncate(BLOCKS), lambda: truncate(TRANSFERS))
    return _list_row_states(store.snapshot()).drop("reorg_detected_at", "status")


def rollback_above_height(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Soft rollback: atomically mark blocks and transfers above the queued heights non-canonical. Return all rows."""
    edits = read_table(spark, data_dir, "block_edits")
    store = seeded_store(spark, store_dir, data_dir, BLOCKS, TRANSFERS)
    with store.transaction() as transaction:
        before = transaction.before
        rollback_times = materialize_lookup(
            mutations.rollback_times(before.read(BLOCKS), before.read(TRANSFERS), edits)
        )

        def roll_back(table: Table) -> None:
            affected_heights = rollback_times.withColumnRenamed(
                "height", table.position
            )
            transaction.update(
                table,
                lambda df: mutations.apply_soft_rollbacks(
                    df, table.position, rollback_times
                ),
                affected=lambda: before.read_matching(
                    table, affected_heights, [table.position, "chain_id"]
                ),
            )

        run_concurrently(spark, lambda: roll_back(BLOCKS), lambda: roll_back(TRANSFERS))
    return _list_row_states(store.snapshot())


def finalize_blocks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Finalize and return the stored blocks that are at least the safe depth below the fetched tips."""
    settings, headers = read_tables(spark, data_dir, "chain_settings", "raw_blocks")
    bounds = pin(
        with_settings(chain_tips(headers), settings).selectExpr(
            "chain_id", "tip - safe_depth AS bound"
        )
    )
    with seeded_store(spark, store_dir, data_dir, BLOCKS).transaction() as transaction:
        finalizable_blocks = get_finalizable_blocks(
            transaction.before.read(BLOCKS), bounds
        )
        finalize_up_to(transaction, bounds, finalizable_blocks)
    return finalizable_blocks.select("id", "chain_id", "number", "hash")


def repair_token_addresses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill missing token addresses from the logs and return the outcome for each transfer that lacked one."""
    decoded = decode_transfer_logs(read_table(spark, data_dir, "raw_logs"))
    with seeded_store(
        spark, store_dir, data_dir, TRANSFERS
    ).transaction() as transaction:
        transfers = transaction.before.read(TRANSFERS)
        lookup_results = materialize(mutations.find_missing_tokens(transfers, decoded))
        transaction.update(
            TRANSFERS,
            lambda df: mutations.backfill_tokens(df, lookup_results),
            affected=lambda: transfers.filter("token_address = ''"),
        )
    return lookup_results


def migrate_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate block and transfer files, in any mix of the two schema versions, into a store with the current schema.

    Rows from files without `status` or `token_address` get that column's default; nulls in files that have the
    column are preserved. Tables already in the store are left unchanged. Return the total row count and the number
    of rows defaulted by this run, per table, chain and value of the added column.
    """

    def migrate(name: str, table: Table) -> DataFrame:
        column, default = mutations.ADDED_COLUMNS[name]
        if transaction.before.holds(table):
            df = transaction.before.read(table).withColumn("is_defaulted", lit(False))
        else:
            df = transaction.replace(
                table, read_with_default(spark, data_dir, table.name, column, default)
            )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "chain_id",
            f"{column} AS column_value",
            "is_defaulted",
        )

    with Store(spark, store_dir).transaction() as transaction:
        migrated_dfs = run_concurrently(
            spark,
            *(partial(migrate, name, table) for name, table in STORED_TABLES.items()),
        )
    return (
        reduce(DataFrame.union, migrated_dfs)
        .groupBy("table_name", "chain_id", "column_value")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(is_defaulted) AS defaulted_count"),
        )
    )


def get_finalizable_blocks(blocks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the blocks that would be updated by finalizing up to each chain's `bound`."""
    return (
        blocks.join(bounds, "chain_id")
        .filter(mutations.is_finalizable("bound"))
        .drop("bound")
    )


def finalize_up_to(
    transaction: Transaction, bounds: DataFrame, finalizable_blocks: DataFrame
) -> None:
    """Finalize each chain's blocks up to its `bound`. `finalizable_blocks` must contain all affected stored blocks."""
    transaction.update(
        BLOCKS,
        lambda df: mutations.finalize(
            df.join(bounds, "chain_id", "left"), "bound"
        ).drop("bound"),
        affected=lambda: finalizable_blocks,
    )


def _upsert_batch(
    transaction: Transaction,
    table: Table,
    batch: DataFrame,
    upsert: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert a batch and return the full table with the `action` taken on each row."""
    before = transaction.before
    written = transaction.update(
        table, upsert, affected=lambda: before.read_matching(table, batch, table.key)
    )
    if before.holds(table):
        return upsert_rows(
            before.read(table).withColumn("action", lit("untouched")),
            written,
            table.key,
        )
    return written


def _list_row_states(snapshot: Snapshot) -> DataFrame:
    """Return the `row_key`, height and state of every block and transfer."""
    state_columns = "is_canonical", "reorg_detected_at"
    blocks = snapshot.read(BLOCKS).selectExpr(
        "'blocks' AS table_name",
        "chain_id",
        "string(id) AS row_key",
        "number AS height",
        *state_columns,
        "status",
    )
    transfers = snapshot.read(TRANSFERS).selectExpr(
        "'transfers'",
        "chain_id",
        "concat(tx_hash, '-', log_index)",
        "block_number",
        *state_columns,
        "NULL",
    )
    return blocks.union(transfers)
