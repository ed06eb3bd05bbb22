"""Data quality audits. Each job returns its findings, so an empty result means the audit passed."""

from pyspark.sql import DataFrame, SparkSession

from chainlake.operators import audits
from chainlake.operators.logs import well_formed_logs
from chainlake.sources.tables import read_table, read_tables


def redo_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List blocks that were saved but never marked processed, and whether a normal restart would skip them."""
    return audits.find_unprocessed_blocks(
        *read_tables(spark, data_dir, "stored_blocks", "stored_transfers")
    )


def audit_height_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find height ranges with no canonical block. Fork checks skip these gaps, and they need a backfill."""
    return audits.find_height_gaps(read_table(spark, data_dir, "stored_blocks"))


def audit_block_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored blocks form one linked chain with consistent flags."""
    return audits.check_block_integrity(read_table(spark, data_dir, "stored_blocks"))


def audit_orphan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find canonical transfers that were orphaned when their block was deleted or rolled back."""
    return audits.find_orphan_transfers(
        *read_tables(spark, data_dir, "stored_transfers", "stored_blocks")
    )


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate transfer keys as harmless or as conflicts that first-write-wins deduplication would hide."""
    return audits.find_duplicate_keys(read_table(spark, data_dir, "raw_logs"))


def audit_write_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate journaled writes against the tables' not-null, length and numeric constraints before loading."""
    return audits.find_constraint_violations(read_table(spark, data_dir, "store_calls"))


def audit_store_against_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored transfers with the node's logs to find missing, extra and stale rows."""
    tables = read_tables(
        spark, data_dir, "stored_blocks", "stored_transfers", "raw_blocks", "raw_logs"
    )
    return audits.reconcile_store_with_node(*tables)


def audit_partial_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks whose logs the node only partially delivered, based on gaps in the log index."""
    return audits.find_log_index_gaps(
        well_formed_logs(read_table(spark, data_dir, "raw_logs"))
    )


def audit_double_counted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments stored under multiple log indexes after a fork, which consumers might double-count."""
    return audits.find_double_counted_payments(
        read_table(spark, data_dir, "stored_transfers")
    )
