"""Service health monitoring: progress, errors, latency, finality, lag and downtime."""

from pyspark.sql import DataFrame, SparkSession

from chainlake.operators import finality, indexer, monitoring, rpc, sketches
from chainlake.operators.settings import IS_LAGGING
from chainlake.sources.tables import read_optional_table, read_table, read_tables


def metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service's counters and gauges as of the end of each run."""
    return monitoring.run_metrics(
        *read_tables(spark, data_dir, "run_events", "tip_polls")
    )


def metrics_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the metrics of each chain's latest run as Prometheus series, ready to be exported as text."""
    events, polls = read_tables(spark, data_dir, "run_events", "tip_polls")
    return monitoring.prometheus_metrics(events, polls, lag_alerts(spark, data_dir))


def errors_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retryable and fatal RPC and database errors per chain and day."""
    return monitoring.errors_by_class(read_table(spark, data_dir, "run_events"))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each chain's cumulative histogram of block processing times."""
    return monitoring.duration_histogram(read_table(spark, data_dir, "run_events"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of RPC calls and block processing per chain."""
    return sketches.latency_quantiles(read_table(spark, data_dir, "run_events"))


def indexing_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput in blocks per second, including hours in which no blocks were indexed."""
    return monitoring.hourly_throughput(read_table(spark, data_dir, "run_events"))


def rpc_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RPC outcomes under the five-attempt policy: immediate success, success on retry, fatal or exhausted."""
    return monitoring.retry_outcomes(read_table(spark, data_dir, "run_events"))


def rpc_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with five or more consecutive RPC failures."""
    return monitoring.failure_streaks(read_table(spark, data_dir, "run_events"))


def service_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run, whether it stopped cleanly or crashed, and the downtime that followed."""
    return monitoring.downtime(*read_tables(spark, data_dir, "run_events", "tip_polls"))


def finality_advances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the finalizer ticks that advanced the finalized height, and by how many blocks."""
    ticks = finality.advancing_ticks(
        *read_tables(spark, data_dir, "tip_polls", "chain_settings")
    )
    return ticks.select(
        "poll_id", "chain_id", "run_id", "polled_at", "finalized_up_to", "advanced_by"
    )


def lag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chain's current indexing lag behind the tip and whether it triggers an alert.

    The tip is the greater of the node's last reported height and the highest ingested header.
    """
    settings, blocks, headers = read_tables(
        spark, data_dir, "chain_settings", "stored_blocks", "raw_blocks"
    )
    polled_tips = rpc.get_latest_tips(
        read_optional_table(spark, data_dir, "rpc_responses")
    )
    ranges = indexer.resume_ranges(
        settings, blocks, polled_tips.unionByName(headers.select(*polled_tips.columns))
    )
    lag_exprs = "tip - last_processed AS lag", f"({IS_LAGGING}) IS TRUE AS is_alert"
    return ranges.selectExpr("chain_id", "tip", "last_processed", *lag_exprs)


def lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lag check for every tick that advanced finality. Lag above twice the safe depth raises an alert."""
    return finality.lag_checks(
        *read_tables(spark, data_dir, "tip_polls", "stored_blocks", "chain_settings")
    )


def lag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive lagging polls into episodes to distinguish sustained lag from short spikes."""
    return finality.lag_episodes(
        *read_tables(spark, data_dir, "tip_polls", "run_events", "chain_settings")
    )


def time_to_finality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each canonical block's time to the first tick that could finalize it."""
    return finality.time_to_finality(
        *read_tables(spark, data_dir, "stored_blocks", "tip_polls", "chain_settings")
    )
