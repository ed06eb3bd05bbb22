"""Tests that the skew-safe primitives match the standard window functions and joins they replace."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from chainlake.primitives import quadrant, ranges
from chainlake.primitives.contraction import mark_ancestors, with_tree_roots
from chainlake.primitives.quadrant import (
    Points,
    min_cost_in_quadrant,
    cheapest_positions,
)
from chainlake.primitives.running import RunningAggregate, join_as_of, with_running
from tests.support import assert_rows_equal, collect_rows

small = st.integers(-4, 4)


@pytest.fixture
def scattered(spark):
    """Return rows with a hot key, unique positive and negative positions, and many null values."""
    return spark.range(600).selectExpr(
        "least(id % 5, 2) AS key",
        "id * 37 % 601 - 300 AS position",
        "IF(pmod(hash(id), 4) = 0, pmod(hash(id, 1), 50), NULL) AS value",
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates(scattered, descending):
    result = with_running(
        scattered,
        ["key"],
        ["position"],
        descending=descending,
        span_bits=3,
        total=RunningAggregate("sum", "value"),
        record=RunningAggregate("max", "value", include_current=False),
        previous=RunningAggregate("last", "value", include_current=False),
    )
    window_prefix = f"PARTITION BY key ORDER BY position {'DESC' if descending else ''} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    expected = scattered.selectExpr(
        "*",
        f"coalesce(sum(value) OVER ({window_prefix} CURRENT ROW), 0) AS total",
        f"max(value) OVER ({window_prefix} 1 PRECEDING) AS record",
        f"last(value, true) OVER ({window_prefix} 1 PRECEDING) AS previous",
    )
    assert_rows_equal(result, collect_rows(expected))


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_excludes_exact_matches(scattered, forward):
    rows = collect_rows(scattered)
    sign = 1 if forward else -1

    def find_nearest_value(probe: dict) -> int | None:
        candidates = (
            row
            for row in rows
            if row["key"] == probe["key"] and row["value"] is not None
        )
        distances = (
            (sign * (row["position"] - probe["position"]), row["value"])
            for row in candidates
        )
        return min((pair for pair in distances if pair[0] > 0), default=(0, None))[1]

    result = join_as_of(
        scattered.drop("value"),
        scattered,
        ["key"],
        "position",
        "value",
        forward=forward,
        span_bits=3,
    )
    assert_rows_equal(
        result, [row | {"value": find_nearest_value(row)} for row in rows]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(small, small), max_size=30),
    st.lists(st.tuples(small, small, small), max_size=40),
)
def test_cell_search_matches_brute_force(probes, events):
    positions = cheapest_positions(
        *np.array(probes, int).reshape(-1, 2).T, *np.array(events, int).reshape(-1, 3).T
    )
    for (x, y), position in zip(probes, positions, strict=True):
        costs = {
            i: cost
            for i, (event_x, event_y, cost) in enumerate(events)
            if event_x > x and event_y < y
        }
        assert costs[position] == min(costs.values()) if costs else position == -1


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ("IF(id % 3 = 0, 7, hash(id) % 40)", "IF(id % 5 = 0, 0, hash(id, 1) % 40)"),
        ("id", "id + hash(id) % 9"),
    ],
    ids=["hot", "diagonal"],
)
def test_grid_search_matches_brute_force_and_limits_task_size(
    spark, small_tasks, monkeypatch, a, b
):
    def search_with_size_check(*coordinates):
        assert len(coordinates[0]) + len(coordinates[2]) <= max_points
        return cheapest_positions(*coordinates)

    max_points = quadrant.POINTS_PER_TASK
    monkeypatch.setattr(quadrant, "cheapest_positions", search_with_size_check)
    points_df = spark.range(1500).selectExpr(
        "id", "IF(id < 30, 2, id % 2) AS key", f"{a} AS a", f"{b} AS b"
    )
    points = Points(points_df, col("a"), col("b"))
    result = min_cost_in_quadrant(points, points, ["key"], col("id"), best=col("id"))
    rows = collect_rows(points_df)

    def find_min_id(probe: dict) -> int | None:
        candidates = (
            row
            for row in rows
            if row["key"] == probe["key"]
            and row["a"] > probe["a"]
            and row["b"] < probe["b"]
        )
        return min((row["id"] for row in candidates), default=None)

    assert_rows_equal(result, [row | {"best": find_min_id(row)} for row in rows])


def test_finds_roots_and_ancestors_in_deep_trees(spark, small_tasks):
    rng = random.Random(0)
    parents = {
        node: -1 if rng.random() < 0.01 else node - rng.choice([1, 1, 1, 2, 5])
        for node in range(400)
    }

    def get_path_to_root(node: int) -> list[int]:
        return [node, *get_path_to_root(parents[node])] if node in parents else []

    start_nodes = (399, 250, 17)
    rows = [
        (node, str(node), str(parent), node in start_nodes)
        for node, parent in parents.items()
    ]
    nodes = spark.createDataFrame(
        rows, "height INT, node STRING, parent STRING, is_marked BOOLEAN"
    )
    roots = with_tree_roots(nodes.drop("is_marked"), ["height"]).select(
        "height", "root"
    )
    assert dict(roots.collect()) == {
        node: str(get_path_to_root(node)[-1]) for node in parents
    }
    marked = mark_ancestors(nodes, ["height"]).filter("is_marked")
    assert {row.height for row in marked.collect()} == {
        node for start in start_nodes for node in get_path_to_root(start)
    }


@pytest.mark.parametrize("limit", [1, 32])
def test_within_ranges_filter_and_join_strategies(spark, scattered, monkeypatch, limit):
    monkeypatch.setattr(ranges, "ALWAYS_PUSHED_RANGES", limit)
    bounds = spark.createDataFrame(
        [(0, -20, 35), (1, None, 5), (2, 100, 2**62), (9, 0, 9)],
        "key BIGINT, low BIGINT, high BIGINT",
    )
    expected = scattered.filter(
        "key = 0 AND position BETWEEN -20 AND 35 OR key = 2 AND position >= 100"
    )
    assert_rows_equal(
        ranges.within_ranges(scattered, bounds, "key", "position"),
        collect_rows(expected),
    )


def test_pagination_across_span_and_chunk_boundaries(spark, small_tasks):
    pages = [
        (0, 0, 3),
        (1, 250, 10),
        (2, 255, 1),
        (3, 100, 2**31 - 1),
        (4, 999, 5),
        (5, 1000, 5),
    ]
    requests = spark.createDataFrame(
        pages, "request_id INT, page_offset INT, page_limit INT"
    ).withColumn("key", lit(1))
    df = spark.range(-50_000, 50_000, 100).selectExpr("1 AS key", "id")
    expected = [
        {"request_id": request_id, "position": position, "key": 1, "id": row_id}
        for request_id, offset, limit in pages
        for position, row_id in enumerate(
            range(-50_000, 50_000, 100)[offset : offset + limit], start=1
        )
    ]
    assert_rows_equal(ranges.paginate(requests, df, ["key"], ["id"]), expected)
