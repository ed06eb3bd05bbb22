"""Analytics jobs: approximate aggregations, account graph analysis and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from chainlake.operators import graph, learning, sketches
from chainlake.sources.tables import read_table, read_tables


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's distinct active accounts per day and over the trailing week."""
    return sketches.active_accounts(
        *read_tables(spark, data_dir, "stored_transfers", "stored_blocks")
    )


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts that emit at least 0.5% of all logs, to detect hot tokens and spam."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "raw_logs"))


def approx_token_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find token pairs whose accounts largely overlap, such as a token and its wrapped version."""
    return sketches.token_overlap(read_table(spark, data_dir, "stored_transfers"))


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connected components of the transfer graph, to find account groups isolated from the main component."""
    return graph.account_components(read_table(spark, data_dir, "stored_transfers"))


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by PageRank over the transfer graph, to find exchanges, routers and other hubs."""
    return graph.account_pagerank(read_table(spark, data_dir, "stored_transfers"))


def trace_flagged_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace tokens forward in time from flagged addresses for up to four hops, to find potential recipients."""
    return graph.trace_flagged_transfers(
        *read_tables(spark, data_dir, "stored_transfers", "watched_addresses")
    )


def learn_block_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model a block's processing time from its load, to size backfills. Returns the held-out predictions."""
    return learning.predict_durations(
        *read_tables(spark, data_dir, "run_events", "stored_transfers")
    )


def learn_reorg_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model a block's reorg probability from its arrival features. Returns the held-out predictions."""
    return learning.predict_replacements(read_table(spark, data_dir, "raw_blocks"))


def learn_address_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by behaviour, to separate one-time receivers, regular users, distributors and hubs."""
    return learning.segment_accounts(read_table(spark, data_dir, "stored_transfers"))


def learn_transfer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each token's typical amounts and timing, and score transfers to detect outsized mints and spam airdrops."""
    return learning.score_anomalies(
        *read_tables(spark, data_dir, "stored_transfers", "stored_blocks")
    )
