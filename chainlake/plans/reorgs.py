"""Chain reorganization analysis: fork points, depth and impact."""

from pyspark.sql import DataFrame, SparkSession

from chainlake.operators import forks, indexer, reorgs
from chainlake.operators.logs import decode_transfer_logs
from chainlake.sources.tables import read_table, read_tables


def reorg_parent_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers whose parent hash does not match the block known at the previous height at fetch time."""
    return reorgs.parent_mismatches(read_table(spark, data_dir, "raw_blocks"))


def reorg_common_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each chain's highest common ancestor between the store and the node, or report why there is none."""
    return indexer.common_ancestors(
        *read_tables(spark, data_dir, "stored_blocks", "raw_blocks")
    )


def reorg_depth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every reorg in the header feed to its common ancestor, and flag those deeper than three blocks."""
    return reorgs.reorg_depths(read_table(spark, data_dir, "raw_blocks"))


def reorg_transfer_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transfer in an orphaned block as kept, moved, renumbered or dropped."""
    logs, headers = read_tables(spark, data_dir, "raw_logs", "raw_blocks")
    return reorgs.classify_reorged_transfers(decode_transfer_logs(logs), headers)


def reorg_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount each recipient would have been credited by permanently rolled-back transfers."""
    return reorgs.credit_exposure(read_table(spark, data_dir, "stored_transfers"))


def confirmation_depth_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often blocks were replaced at each candidate confirmation depth, to tune a chain's safe depth."""
    return reorgs.replacement_risk(read_table(spark, data_dir, "raw_blocks"))


def canonical_chain_from_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the canonical chain from parent links alone, without relying on fetch order."""
    return forks.resolve_canonical_chain(read_table(spark, data_dir, "raw_blocks"))


def fork_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orphaned blocks into forks, and measure each fork's length, branching and lifetime."""
    return forks.find_orphaned_branches(read_table(spark, data_dir, "raw_blocks"))
