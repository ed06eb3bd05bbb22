"""Tests for physical plan properties that matter at scale but do not affect results on small inputs."""

import re

import pytest

from chainlake.operators.logs import decode_transfer_logs
from chainlake.plans import ingestion, monitoring, reads, tokens
from chainlake.primitives.keyed import semi_join
from chainlake.primitives.ranges import within_ranges
from chainlake.primitives.running import find_hot_keys, span_bits_for
from chainlake.sources import scratch
from chainlake.sources.tables import read_table
from tests.support import get_query_plan


@pytest.fixture
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.fixture
def skewed(large):
    return large.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id, 1) AS key", "xxhash64(id) AS value"
    )


def test_decoding_uses_no_python_udfs(spark, sample):
    assert "Python" not in get_query_plan(
        ingestion.decode_transfers(spark, sample.path)
    )


def test_token_balances_shuffles_once_and_prunes_columns(spark, sample):
    plan = get_query_plan(tokens.token_balances(spark, sample.path))
    assert (
        plan.count("Exchange") == 1 and "partial_sum" in plan and "tx_hash" not in plan
    )


def test_top_holders_applies_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_query_plan(tokens.top_holders(spark, sample.path)),
    )


def test_height_range_filter_is_pushed_down(spark, sample):
    ranges = spark.createDataFrame(
        [(7, 100, 200)], "chain_id BIGINT, low BIGINT, high BIGINT"
    )
    logs = within_ranges(
        read_table(spark, sample.path, "raw_logs"), ranges, "chain_id", "block_number"
    )
    pushed_filters = re.search(
        r"PushedFilters: .*", get_query_plan(decode_transfer_logs(logs), "formatted")
    )[0]
    assert (
        "EqualTo(chain_id,7)" in pushed_filters
        and "GreaterThanOrEqual(block_number,100)" in pushed_filters
    )


@pytest.mark.parametrize(
    "job", [reads.logs_in_ranges, reads.block_pages, monitoring.time_to_finality]
)
def test_range_queries_avoid_nested_loop_joins(large, sample, job):
    assert not re.search(
        "NestedLoop|Cartesian", get_query_plan(job(large, sample.path))
    )


@pytest.mark.parametrize(
    "job",
    [reads.block_pages, monitoring.rpc_failure_streaks, monitoring.service_downtime],
)
def test_windows_are_partitioned_or_ordered_by_span(spark, sample, job):
    windows = re.findall(
        r"windowspecdefinition\(([^(]*)\(", get_query_plan(job(spark, sample.path))
    )
    assert windows and all("_span" in window for window in windows)


def test_skew_join_optimization_applies_before_grouping_by_join_key(skewed):
    aggregated = (
        semi_join(skewed, skewed.filter("key < 50"), ["key"])
        .groupBy("key")
        .max("value")
    )
    aggregated.collect()
    assert "skew=true" in get_query_plan(aggregated)


def test_span_width_scales_with_input_size(spark):
    widths = [
        2 ** span_bits_for(spark.range(row_count).filter("id > 0"))
        for row_count in (10**3, 10**8, 10**12)
    ]
    assert widths == [256, 8192, 2**20]


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert find_hot_keys(skewed, ["key"]).collect() == [(1,)]


@pytest.mark.parametrize("prepare", [scratch.pin, scratch.materialize_lookup])
def test_lookup_is_broadcast_only_within_size_limit(
    large, skewed, monkeypatch, prepare
):
    lookup = large.range(100).selectExpr("id AS key")
    assert "Broadcast" not in get_query_plan(
        skewed.join(prepare(lookup), "key")
    ), "the session wants no broadcasts at all"
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "BroadcastHashJoin" in get_query_plan(skewed.join(prepare(lookup), "key"))
    monkeypatch.setattr(scratch, "MAX_PINNED_ROWS", 10)
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 10)
    oversized_lookup = prepare(lookup)
    assert oversized_lookup.count() == 100 and "Broadcast" not in get_query_plan(
        skewed.join(oversized_lookup, "key")
    )
