"""Finality and indexing lag over time, reconstructed from chain tip polls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from chainlake.functions.times import epoch_micros, seconds_between
from chainlake.operators.settings import IS_LAGGING, with_settings
from chainlake.primitives.quadrant import Points, min_cost_in_quadrant
from chainlake.primitives.ranges import MAX_POSITION
from chainlake.primitives.running import (
    TIME_SPAN_BITS,
    RunningAggregate,
    join_as_of,
    with_running,
)
from chainlake.sources.scratch import materialize

_RUN_KEY = ["run_id", "chain_id"]


def finalizer_ticks(polls: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the finalizer polls that can finalize blocks, with the finalized height as `finalized_up_to`."""
    ticks = with_settings(polls.filter("poller = 'finalizer'"), settings)
    return ticks.selectExpr("*", "tip - safe_depth AS finalized_up_to").filter(
        "finalized_up_to > 0"
    )


def advancing_ticks(polls: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the ticks that raise their run's maximum finalized height, with the increase as `advanced_by`."""
    ticks = finalizer_ticks(polls, settings).distinct()
    with_previous_max = with_running(
        ticks,
        _RUN_KEY,
        ["poll_id"],
        reached=RunningAggregate("max", "finalized_up_to", include_current=False),
    )
    return with_previous_max.selectExpr(
        "*", "finalized_up_to - coalesce(reached, 0) AS advanced_by"
    ).filter("advanced_by > 0")


def lag_checks(polls: DataFrame, blocks: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute the lag between the tip and the highest processed canonical block, as of each advancing tick."""
    ticks = advancing_ticks(polls, settings).select(
        "poll_id", *_RUN_KEY, "polled_at", "tip", "safe_depth"
    )
    poll_micros = epoch_micros("polled_at")
    valid_until = when(col("is_canonical"), MAX_POSITION).otherwise(
        epoch_micros("reorg_detected_at")
    )
    processed_blocks = blocks.filter(
        "processed_at IS NOT NULL AND (is_canonical OR reorg_detected_at > processed_at)"
    )
    ticks_with_height = min_cost_in_quadrant(
        Points(ticks, poll_micros, poll_micros + 1),
        Points(processed_blocks, valid_until, epoch_micros("processed_at")),
        ["chain_id"],
        cost=expr("~number"),
        indexed_height=col("number"),
    )
    checks = ticks_with_height.filter("indexed_height IS NOT NULL").selectExpr(
        "poll_id",
        "chain_id",
        "run_id",
        "tip",
        "indexed_height",
        "tip - indexed_height AS lag",
        f"{IS_LAGGING} AS is_alert",
    )
    return with_running(
        materialize(checks),
        _RUN_KEY,
        ["poll_id"],
        lag_events_total=RunningAggregate("sum", "int(is_alert)"),
    )


def lag_episodes(polls: DataFrame, events: DataFrame, settings: DataFrame) -> DataFrame:
    """Group consecutive lagging polls into episodes, using the next healthy poll as the grouping key."""
    progress = (
        events.filter("kind = 'processed' AND height IS NOT NULL")
        .groupBy(epoch_micros("event_time").alias("moment"), "chain_id")
        .agg(expr("max_by(height, event_id) AS height"))
    )
    # Shift polls by one microsecond so that the as-of join includes events with the same timestamp.
    successful_polls = (
        polls.filter("tip IS NOT NULL")
        .select("poll_id", "chain_id", "polled_at", "tip")
        .distinct()
    )
    shifted_polls = successful_polls.withColumn("moment", epoch_micros("polled_at") + 1)
    polls_with_height = join_as_of(
        shifted_polls,
        progress,
        ["chain_id"],
        "moment",
        "height",
        span_bits=TIME_SPAN_BITS,
    )
    polls_with_lag = materialize(
        with_settings(
            polls_with_height.filter("height IS NOT NULL"), settings
        ).selectExpr(
            "poll_id",
            "chain_id",
            "polled_at",
            "tip - height AS lag",
            f"{IS_LAGGING} AS is_lagging",
        )
    )
    next_healthy = RunningAggregate(
        "last", "IF(is_lagging, NULL, struct(poll_id, polled_at))"
    )
    return (
        with_running(
            polls_with_lag,
            ["chain_id"],
            ["poll_id"],
            descending=True,
            recovery=next_healthy,
        )
        .filter("is_lagging")
        .groupBy("chain_id", "recovery")
        .agg(
            expr("min(poll_id) AS first_poll_id"),
            expr("min_by(polled_at, poll_id) AS started_at"),
            expr("max_by(polled_at, poll_id) AS last_seen_at"),
            expr("count(*) AS poll_count"),
            expr("max(lag) AS max_lag"),
        )
        .selectExpr(
            "first_poll_id",
            "chain_id",
            "started_at",
            "last_seen_at",
            "poll_count",
            "max_lag",
            "recovery.polled_at AS recovered_at",
        )
    )


def time_to_finality(
    blocks: DataFrame, polls: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return each canonical block's finality time and latency, from the first tick since creation to cover its height."""
    canonical = blocks.filter("is_canonical").select(
        "id", "chain_id", "number", "block_time", "created_at"
    )
    poll_micros = epoch_micros("polled_at")
    finalized = min_cost_in_quadrant(
        Points(
            canonical,
            coalesce(epoch_micros("created_at") - 1, lit(-MAX_POSITION)),
            expr("1 - number"),
        ),
        Points(finalizer_ticks(polls, settings), poll_micros, expr("-finalized_up_to")),
        ["chain_id"],
        cost=poll_micros,
        final_at=col("polled_at"),
    )
    wait_seconds = seconds_between("block_time", "final_at").alias("wait_seconds")
    return finalized.select("id", "chain_id", "number", "final_at", wait_seconds)
