"""Detect block replacements as seen by a consumer that reads headers in `seq` order and tracks one hash per height.

A header that conflicts with this chain view replaces the hash at its height and rolls back all greater heights.
A header therefore raises an alert if and only if it differs from the previous one at its height and no alert at
a lower height occurred in between. Only these few candidates (`contenders`) depend on each other. They are
resolved in parallel, grouped into `seq` ranges called spans.
"""

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chainlake.operators.headers import with_previous_fetch
from chainlake.operators.indexer import DEEP_REORG_DEPTH
from chainlake.primitives.keyed import semi_join
from chainlake.primitives.quadrant import Points, min_cost_in_quadrant
from chainlake.primitives.running import find_hot_keys
from chainlake.sources.schemas import HEIGHT_KEY
from chainlake.sources.scratch import materialize

SPAN_BITS = 16


def find_replacements(fetches: DataFrame) -> DataFrame:
    """Return the distinct fetches that conflict with the chain view, with `old_hash` and `new_hash`.

    An alert in an earlier span may already have rolled back the block that a candidate would replace. Such changes
    are propagated and the affected spans recomputed until convergence. Each iteration finalizes at least the next span.
    """
    contenders = materialize(
        with_previous_fetch(fetches, find_hot_keys(fetches, HEIGHT_KEY))
        .filter("hash != previous_hash")
        .selectExpr(
            "seq",
            "chain_id",
            "number",
            "previous_hash AS old_hash",
            "hash AS new_hash",
            "previous_seq",
            f"shiftright(seq, {SPAN_BITS}) AS span",
        )
    )
    cross_span = contenders.filter(f"shiftright(previous_seq, {SPAN_BITS}) < span")
    alerts = _resolve_replacements(contenders)
    excluded = contenders.select("seq", "span").limit(0)
    while not cross_span.isEmpty():
        undone = _with_undone_by(
            Points(cross_span, col("previous_seq"), col("number")), alerts
        )
        undone_earlier = undone.filter(f"shiftright(undone_by, {SPAN_BITS}) < span")
        previous_excluded = excluded
        excluded = materialize(undone_earlier.select("seq", "span"))
        changes = materialize(
            excluded.union(previous_excluded)
            .groupBy("seq", "span")
            .count()
            .filter("count = 1")
        )
        if changes.isEmpty():
            break
        recomputed = _resolve_replacements(
            semi_join(contenders, changes, ["span"]).join(excluded, "seq", "left_anti")
        )
        alerts = materialize(
            recomputed.unionByName(alerts.join(changes, "span", "left_anti"))
        )
    return alerts.drop("previous_seq", "span")


def with_undone_by(fetches: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add `undone_by`, the `seq` of the alert that rolls back each fetch, if any."""
    return _with_undone_by(Points(fetches, col("seq"), expr("number + 1")), alerts)


def with_undone_heights(alerts: DataFrame, undone_fetches: DataFrame) -> DataFrame:
    """Add the number of heights that each alert rolls back and whether it is a deep reorg."""
    counts = (
        undone_fetches.filter("undone_by IS NOT NULL")
        .groupBy(col("undone_by").alias("seq"))
        .agg(expr("count(DISTINCT number) AS undone_heights"))
    )
    return alerts.join(counts, "seq").selectExpr(
        "*", f"undone_heights > {DEEP_REORG_DEPTH} AS is_deep"
    )


def _with_undone_by(query_points: Points, alerts: DataFrame) -> DataFrame:
    seq = col("seq")
    return min_cost_in_quadrant(
        query_points,
        Points(alerts, seq, col("number")),
        ["chain_id"],
        seq,
        undone_by=seq,
    )


def _resolve_replacements(contenders: DataFrame) -> DataFrame:
    return materialize(
        contenders.groupBy("span").applyInArrow(
            _resolve_span_replacements, contenders.schema
        )
    )


def _resolve_span_replacements(contenders: pa.Table) -> pa.Table:
    contenders = contenders.sort_by("seq")
    # One monotonic stack per chain, increasing in both seq and height, of the alerts
    # that have no later alert at the same or a lower height.
    alert_stacks: dict[int, list[tuple[int, int]]] = {}
    is_alert = []
    for chain_id, seq, number, previous_seq in zip(
        *(
            contenders[name].to_pylist()
            for name in ("chain_id", "seq", "number", "previous_seq")
        )
    ):
        stack = alert_stacks.setdefault(chain_id, [])
        next_alert_idx = bisect_right(stack, previous_seq, key=lambda alert: alert[0])
        is_alert.append(
            next_alert_idx == len(stack) or stack[next_alert_idx][1] >= number
        )
        if is_alert[-1]:
            while stack and stack[-1][1] >= number:
                stack.pop()
            stack.append((seq, number))
    return contenders.filter(is_alert)
