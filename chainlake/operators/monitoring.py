"""Service metrics computed from the event log and polls. Duplicate rows are counted once."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string, when

from chainlake.functions.errors import (
    MAX_ATTEMPTS,
    is_retryable_node_error,
    is_retryable_store_error,
)
from chainlake.functions.times import epoch_micros, hour_start, seconds_between
from chainlake.operators.settings import IS_LAGGING
from chainlake.primitives.keyed import last_by
from chainlake.primitives.running import TIME_SPAN_BITS, RunningAggregate, with_running
from chainlake.sources.scratch import pin

# Upper bounds of the processing time histogram, in seconds. These are the default Prometheus buckets.
DURATION_BOUNDS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.1",
    "0.25",
    "0.5",
    "1",
    "2.5",
    "5",
    "10",
    "+Inf",
)

# Spark orders NaN above infinity, so this also excludes NaN.
HAS_DURATION = "abs(duration_s) < double('inf')"
IS_NODE_CALL = "kind IN ('rpc_ok', 'rpc_error')"

_RUN_KEY = ["chain_id", "run_id"]


def run_metrics(events: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the final counters and gauges of each run. A gauge holds its last value, or 0 if it was never set."""
    counters = {
        "blocks_processed_total": "processed",
        "reorg_detected_total": "reorg",
        "rpc_errors_total": "rpc_error",
    }
    height_filter = "kind = 'processed' AND height IS NOT NULL"
    tip_filter = "poller IN ('startup', 'indexer') AND tip IS NOT NULL"
    event_metrics = (
        events.select(*_RUN_KEY, "event_id", "kind", "height")
        .distinct()
        .groupBy(*_RUN_KEY)
        .agg(
            *(
                expr(f"count_if(kind = '{kind}') AS {name}")
                for name, kind in counters.items()
            ),
            expr(
                f"max_by(height, event_id) FILTER (WHERE {height_filter}) AS current_block_height"
            ),
        )
    )
    poll_metrics = polls.groupBy(*_RUN_KEY).agg(
        expr(f"max_by(tip, poll_id) FILTER (WHERE {tip_filter}) AS chain_tip_height")
    )
    return event_metrics.join(poll_metrics, _RUN_KEY, "full").fillna(0)


def errors_by_class(events: DataFrame) -> DataFrame:
    """Count node and store errors per chain and day, classified as 'retryable' or 'fatal'."""
    is_retryable = when(
        expr("kind = 'rpc_error'"), is_retryable_node_error("message")
    ).otherwise(is_retryable_store_error("sql_state"))
    error_class = (
        when(is_retryable, "retryable").otherwise("fatal").alias("error_class")
    )
    return (
        events.filter("kind IN ('rpc_error', 'db_error')")
        .groupBy("chain_id", expr("date(event_time) AS day"), "kind", error_class)
        .agg(expr("count(DISTINCT event_id) AS error_count"))
    )


def duration_histogram(events: DataFrame) -> DataFrame:
    """Build a cumulative histogram of block processing times per chain, counting all buckets in one pass."""
    buckets = ", ".join(
        f"'{bound}', count_if(duration_s <= double('{bound}'))"
        for bound in DURATION_BOUNDS
    )
    return (
        events.filter(f"kind = 'processed' AND {HAS_DURATION}")
        .select("event_id", "chain_id", "duration_s")
        .distinct()
        .groupBy("chain_id")
        .agg(
            expr(f"map({buckets}) AS buckets"),
            expr("count(*) AS total_count"),
            expr("sum(duration_s) AS total_seconds"),
        )
        .selectExpr(
            "chain_id",
            "explode(buckets) AS (upper_bound, bucket_count)",
            "total_count",
            "total_seconds",
        )
    )


def prometheus_metrics(
    events: DataFrame, polls: DataFrame, lag_checks: DataFrame
) -> DataFrame:
    """Return Prometheus samples for each chain's most recently started run, as one `value` per `series`."""
    runs = run_metrics(events, polls).join(_run_lifetimes(events, polls), _RUN_KEY)
    latest_runs = pin(last_by(runs, ["chain_id"], "started_at", "run_id"))
    events = events.join(latest_runs, _RUN_KEY, "left_semi")
    errors = (
        errors_by_class(events)
        .filter("kind = 'rpc_error'")
        .groupBy("chain_id", "error_class")
        .agg(expr("sum(error_count) AS errors"))
    )
    alerts = latest_runs.join(
        lag_checks.filter("is_alert").groupBy(*_RUN_KEY).count(), _RUN_KEY, "left"
    )
    histogram = pin(duration_histogram(events))
    duration_metric = "block_processing_duration_seconds"

    def build_samples(
        df: DataFrame, metric: str, value_expr: str, **labels: str
    ) -> DataFrame:
        labels = {"chain_id": "chain_id"} | labels
        series_format = (
            metric + "{" + ",".join(f'{label}="%s"' for label in labels) + "}"
        )
        return df.select(
            format_string(series_format, *labels.values()).alias("series"),
            expr(f"double({value_expr}) AS value"),
        )

    run_metric_names = (
        "blocks_processed_total",
        "reorg_detected_total",
        "current_block_height",
        "chain_tip_height",
    )
    metric_families = [
        *(build_samples(latest_runs, metric, metric) for metric in run_metric_names),
        build_samples(errors, "rpc_errors_total", "errors", type="error_class"),
        build_samples(alerts, "lag_events_total", "coalesce(count, 0)"),
        build_samples(
            histogram, f"{duration_metric}_bucket", "bucket_count", le="upper_bound"
        ),
        build_samples(
            histogram.filter("upper_bound = '+Inf'"),
            f"{duration_metric}_sum",
            "total_seconds",
        ),
        build_samples(
            histogram.filter("upper_bound = '+Inf'"),
            f"{duration_metric}_count",
            "total_count",
        ),
    ]
    return reduce(DataFrame.union, metric_families)


def hourly_throughput(events: DataFrame) -> DataFrame:
    """Count processed blocks per chain and hour, including idle hours. The window has one row per active hour."""
    hour_window = "OVER (PARTITION BY chain_id ORDER BY hour)"
    return (
        events.filter("kind = 'processed'")
        .select(
            "event_id", "chain_id", "height", hour_start("event_time").alias("hour")
        )
        .distinct()
        .groupBy("chain_id", "hour")
        .agg(
            expr("count(*) AS blocks"),
            expr("count(DISTINCT height) AS heights"),
            expr("max(height) AS highest"),
        )
        .selectExpr(
            "*",
            f"max(highest) {hour_window} AS highest_so_far",
            f"coalesce((lead(hour) {hour_window} - hour) div INTERVAL '1' HOUR - 1, 0) AS idle_hours",
        )
        .withColumn("idle", expr("explode(sequence(0L, idle_hours))"))
        .selectExpr(
            "chain_id",
            "hour + INTERVAL '1' HOUR * idle AS hour_start",
            "IF(idle = 0, blocks, 0) AS block_count",
            "IF(idle = 0, heights, 0) AS height_count",
            "block_count / 3600 AS blocks_per_second",
            "highest_so_far",
        )
    )


def retry_outcomes(events: DataFrame) -> DataFrame:
    """Aggregate node calls by final outcome: 'first_try', 'recovered', 'fatal', 'exhausted' or 'abandoned'."""
    attempts = events.filter(f"{IS_NODE_CALL} AND call_id IS NOT NULL").select(
        "event_id",
        "call_id",
        "chain_id",
        "operation",
        expr("kind = 'rpc_ok' AS is_ok"),
        is_retryable_node_error("message").alias("is_retryable"),
        expr(f"IF({HAS_DURATION}, duration_s, 0) AS seconds"),
    )
    outcome = f"""CASE
        WHEN last_try.is_ok THEN IF(tries = 1, 'first_try', 'recovered')
        WHEN last_try.is_retryable THEN IF(tries >= {MAX_ATTEMPTS}, 'exhausted', 'abandoned')
        ELSE 'fatal' END"""
    return (
        attempts.distinct()
        .groupBy("call_id", "chain_id")
        .agg(
            expr(
                "max_by(struct(operation, is_ok, is_retryable), event_id) AS last_try"
            ),
            expr("count(*) AS tries"),
            expr("sum(seconds) AS seconds"),
        )
        .groupBy(
            "chain_id",
            expr("last_try.operation AS operation"),
            expr(f"{outcome} AS outcome"),
        )
        .agg(
            expr("count(*) AS call_count"),
            expr("sum(tries) AS try_count"),
            expr("sum(seconds) AS total_seconds"),
        )
    )


def failure_streaks(events: DataFrame, min_errors: int = MAX_ATTEMPTS) -> DataFrame:
    """Find streaks of at least `min_errors` consecutive node errors by grouping errors on the next success."""
    attempts = events.filter(IS_NODE_CALL).selectExpr(
        "event_id", "chain_id", "event_time", "call_id", "kind = 'rpc_ok' AS is_ok"
    )
    next_success = RunningAggregate(
        "last", "IF(is_ok, struct(event_id, event_time), NULL)"
    )
    return (
        with_running(
            attempts.distinct(),
            ["chain_id"],
            ["event_id"],
            descending=True,
            recovery=next_success,
        )
        .filter("NOT is_ok")
        .groupBy("chain_id", "recovery")
        .agg(
            expr("min(event_id) AS first_event_id"),
            expr("min_by(event_time, event_id) AS started_at"),
            expr("max_by(event_time, event_id) AS last_error_at"),
            expr("count(*) AS error_count"),
            expr("count(DISTINCT call_id) AS call_count"),
        )
        .filter(f"error_count >= {min_errors}")
        .selectExpr(
            "first_event_id",
            "chain_id",
            "started_at",
            "last_error_at",
            "error_count",
            "call_count",
            "recovery.event_time AS recovered_at",
        )
    )


def downtime(events: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each run's lifetime, end state ('stopped', 'crashed' or 'open') and downtime until the next run."""
    with_next_start = with_running(
        _run_lifetimes(events, polls).withColumn("start", epoch_micros("started_at")),
        ["chain_id"],
        ["start", "run_id"],
        descending=True,
        span_bits=TIME_SPAN_BITS,
        next_start=RunningAggregate("last", "started_at", include_current=False),
    )
    return with_next_start.select(
        *_RUN_KEY,
        "started_at",
        "last_alive_at",
        expr(
            "CASE WHEN stopped THEN 'stopped' WHEN next_start IS NULL THEN 'open' ELSE 'crashed' END AS ending"
        ),
        seconds_between("least(last_alive_at, next_start)", "next_start").alias(
            "downtime_seconds"
        ),
    )


def service_status(
    chains: DataFrame,
    store_stats: DataFrame,
    responses: DataFrame,
    reports: DataFrame,
    lag_alerts: DataFrame,
) -> DataFrame:
    """Return store statistics, lag and cumulative counters for each chain with a known `tip`."""
    errors = responses.groupBy("chain_id").agg(
        expr("count_if(outcome != 'ok') AS rpc_errors_total"),
        expr("count_if(outcome = 'retryable') AS retryable_errors"),
    )
    checks = reports.unionByName(
        lag_alerts.selectExpr("chain_id", "true AS is_lagging"),
        allowMissingColumns=True,
    )
    run_totals = checks.groupBy("chain_id").agg(
        expr("sum(blocks_indexed) AS blocks_processed_total"),
        expr("count(ancestor_search) AS reorg_detected_total"),
        expr("count_if(is_lagging) AS lag_events_total"),
    )
    status = chains.filter("tip IS NOT NULL").select("chain_id", "tip", "safe_depth")
    for metrics in (store_stats, errors, run_totals):
        status = status.join(metrics, "chain_id", "left")
    return status.selectExpr(
        "chain_id",
        "tip",
        *(
            f"ifnull({name}, 0) AS {name}"
            for name in ("canonical_blocks", "canonical_transfers")
        ),
        "latest_processed",
        "latest_finalized",
        "tip - latest_processed AS lag",
        f"({IS_LAGGING}) IS TRUE AS is_lagging",
        *(
            f"ifnull({name}, 0) AS {name}"
            for name in (*errors.columns[1:], *run_totals.columns[1:])
        ),
    )


def _run_lifetimes(events: DataFrame, polls: DataFrame) -> DataFrame:
    return (
        events.selectExpr(
            *_RUN_KEY, "event_time AS alive_at", "kind = 'stop' AS is_stop"
        )
        .union(polls.selectExpr(*_RUN_KEY, "polled_at", "false"))
        .groupBy(*_RUN_KEY)
        .agg(
            expr("min(alive_at) AS started_at"),
            expr("max(alive_at) AS last_alive_at"),
            expr("bool_or(is_stop) AS stopped"),
        )
    )
