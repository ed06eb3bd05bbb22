"""Best-match joins on two inequality conditions, such as "the first later rollback below this height".

A plain non-equi join would compare every probe with every event of the same key. Instead, small keys are searched
in a single task, and large keys are partitioned into a grid at the quantiles of both coordinates. A probe's candidate
events then fall into four regions: its own cell, its column, its row, and the cells beyond both. Each region is a
smaller instance of the same problem, with grid indexes replacing some coordinates, and is split recursively while
it is too large. The result is exact, no cross product is built, and the number of points per task is bounded.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, min_by, percentile_approx, struct
from pyspark.sql.types import StructType

from chainlake.primitives.keyed import cogroup, first_by, allow_skew_join
from chainlake.sources.scratch import materialize, materialize_lookup

POINTS_PER_TASK = 250_000

# One row per region, with its sub-key and the coordinates to compare within it. An odd grid index represents
# a single boundary value, so a strict inequality can never match along that axis.
_REGIONS_EXPR = """inline(array(
    struct(array(0, grid_x, grid_y) AS region, x AS region_x, y AS region_y, grid_x % 2 + grid_y % 2 AS flat_axes),
    struct(array(1, grid_x, 0) AS region, x AS region_x, grid_y AS region_y, grid_x % 2 AS flat_axes),
    struct(array(2, 0, grid_y) AS region, grid_x AS region_x, y AS region_y, grid_y % 2 AS flat_axes),
    struct(array(3, 0, 0) AS region, grid_x AS region_x, grid_y AS region_y, 0 AS flat_axes)))"""


@dataclass(frozen=True)
class Points:
    """A DataFrame with x and y coordinates given by non-null integer expressions."""

    rows: DataFrame
    x: Column
    y: Column

    def placed(self, *columns: Column | str) -> DataFrame:
        return self.rows.select(
            self.x.cast("long").alias("x"), self.y.cast("long").alias("y"), *columns
        )


def min_cost_in_quadrant(
    probes: Points,
    events: Points,
    key: Sequence[str],
    cost: Column,
    **output_cols: Column,
) -> DataFrame:
    """Add to each probe the `output_cols` of its key's lowest-cost event with greater x and smaller y, or nulls."""
    payload = struct(*(value.alias(name) for name, value in output_cols.items())).alias(
        "answer"
    )
    events_df = first_by(
        events.placed(*key, cost.alias("cost"), payload), ["x", "y", *key], "cost"
    )
    probes_df = probes.placed(*key, expr("struct(*) AS probe"))
    points = materialize(probes_df.unionByName(events_df, allowMissingColumns=True))
    if (
        points.count() <= POINTS_PER_TASK
        or (grids := _compute_grid_boundaries(points, key)).isEmpty()
    ):
        return _match_by_key(points, key).select("probe.*", "answer.*")
    small = points.join(grids, list(key), "left_anti")
    large = points.join(grids, list(key))
    return (
        _match_by_key(allow_skew_join(small), key)
        .union(_match_by_region(large, key))
        .select("probe.*", "answer.*")
    )


def _compute_grid_boundaries(points: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute grid boundaries for large keys, coarse enough that one probe and one event per cell fit in a task."""
    num_bins = max(math.isqrt(POINTS_PER_TASK // 2) // 2, 2)
    quantiles = [i / num_bins for i in range(1, num_bins)]
    bounds = (
        percentile_approx(axis, quantiles, 8 * num_bins).alias(f"{axis}_borders")
        for axis in "xy"
    )
    hot_keys = materialize_lookup(
        points.groupBy(*key).count().filter(col("count") > POINTS_PER_TASK)
    )
    if hot_keys.isEmpty():
        return hot_keys
    return materialize_lookup(
        allow_skew_join(points.join(hot_keys, list(key), "left_semi"))
        .groupBy(*key)
        .agg(*bounds)
    )


def _match_by_region(points: DataFrame, key: Sequence[str]) -> DataFrame:
    region_key = f"{key[0]}_part"
    point_key = ["x", "y", *key]
    region_point_key = ["region_x", "region_y", region_key]
    gridded = materialize(
        points.selectExpr(
            *point_key, "probe", "cost", "answer", *map(_grid_index, "xy")
        )
    )

    def explode_regions(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", _REGIONS_EXPR)
            .filter("flat_axes = 0")
            .withColumn(region_key, struct(*key, "region"))
        )

    probes_df = gridded.filter("probe IS NOT NULL").drop("answer")
    probe_regions = explode_regions(
        probes_df.select(*point_key, "grid_x", "grid_y").distinct()
    )
    join_sides = probe_regions.select(*region_point_key).distinct(), explode_regions(
        gridded.filter("cost IS NOT NULL")
    )
    region_matches = min_cost_in_quadrant(
        *(Points(df, col("region_x"), col("region_y")) for df in join_sides),
        [region_key],
        col("cost"),
        price=col("cost"),
        winner=col("answer"),
    )
    candidates = probe_regions.join(
        allow_skew_join(region_matches.filter("price IS NOT NULL")), region_point_key
    )
    best_matches = candidates.groupBy(*point_key).agg(
        min_by("winner", "price").alias("answer")
    )
    return probes_df.join(allow_skew_join(best_matches), point_key, "left").select(
        "probe", "answer"
    )


def _grid_index(axis: str) -> str:
    """Build SQL that binary-searches the grid index: 2 * (boundaries below the coordinate), plus 1 on a boundary."""
    steps = ", ".join(
        str(1 << bit)
        for bit in reversed(range(math.isqrt(POINTS_PER_TASK).bit_length()))
    )
    merge = f"(below, step) -> IF(get({axis}_borders, below + step - 1) < {axis}, below + step, below)"
    finish = f"below -> 2 * below + IF(get({axis}_borders, below) = {axis}, 1, 0)"
    return f"aggregate(array({steps}), 0, {merge}, {finish}) AS grid_{axis}"


def _match_by_key(points: DataFrame, key: Sequence[str]) -> DataFrame:
    probes_df = points.filter("probe IS NOT NULL").select(*key, "x", "y", "probe")
    events_df = points.filter("cost IS NOT NULL").select(
        *key, "x", "y", "cost", "answer"
    )
    schema = StructType([points.schema["probe"], points.schema["answer"]])
    return cogroup(probes_df, events_df, key).applyInArrow(_match_in_task, schema)


def _match_in_task(probes: pa.Table, events: pa.Table) -> pa.Table:
    coordinates = [
        table[axis].to_numpy() for table in (probes, events) for axis in "xy"
    ]
    indices = cheapest_positions(*coordinates, events["cost"].to_numpy())
    return pa.table(
        {
            "probe": probes["probe"],
            "answer": events["answer"].take(pa.array(indices, mask=indices < 0)),
        }
    )


def cheapest_positions(
    probe_x: np.ndarray,
    probe_y: np.ndarray,
    event_x: np.ndarray,
    event_y: np.ndarray,
    cost: np.ndarray,
) -> np.ndarray:
    """Return, for each probe, the index of the lowest-cost event with greater x and smaller y, or -1 if none.

    With events sorted by descending x, a probe's candidates form a prefix, which splits into aligned blocks of 1, 2,
    4... events. With each block sorted by y, a running minimum and a binary search resolve all probes at once.
    """
    num_events = len(cost)
    cost_order = np.argsort(cost)
    x_order = np.argsort(event_x)
    prefix_len = num_events - np.searchsorted(event_x[x_order], probe_x, side="right")
    cost_rank = np.argsort(cost_order)[x_order[::-1]]
    unique_y = np.unique(event_y)
    event_y_rank = np.searchsorted(unique_y, event_y[x_order[::-1]])
    probe_y_rank = np.searchsorted(unique_y, probe_y)

    best_rank = np.full(len(probe_x), num_events)
    for bit in range(num_events.bit_length()):
        # The offset keeps blocks separate in the sort and resets the running minimum at each block.
        offset = (np.arange(num_events) >> bit) * (num_events + 1)
        order = np.argsort(offset + event_y_rank)
        running_min = np.minimum.accumulate(cost_rank[order] - offset) + offset
        active = np.flatnonzero((prefix_len >> bit) & 1)
        block = (prefix_len[active] >> bit) - 1
        idx = (
            np.searchsorted(
                offset + event_y_rank[order],
                block * (num_events + 1) + probe_y_rank[active],
            )
            - 1
        )
        best_rank[active] = np.minimum(
            best_rank[active],
            np.where(idx >= block << bit, running_min[idx], num_events),
        )
    return np.append(cost_order, -1)[best_rank]
