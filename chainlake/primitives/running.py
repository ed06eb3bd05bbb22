"""Skew-resistant running aggregates and as-of joins.

A window partitioned only by key sorts all of a key's rows in a single task. Instead, the ordering is split into
spans of consecutive positions. Each span is its own window partition and receives the state of earlier spans as one
carry-in row. Only the span totals, one row per span, go through a per-key window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from chainlake.sources.files import estimate_input_bytes
from chainlake.sources.scratch import materialize, pin

# A span covers 2^bits positions. For microsecond timestamps, this is about 18 minutes.
TIME_SPAN_BITS = 30
_MIN_SPAN_BITS, _MAX_SPAN_BITS = 8, 21
_BYTES_PER_ROW = 32

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 8192
_SAMPLED_ROWS_PER_HOT_KEY = 8


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of the SQL expression `value`. Nulls are ignored."""

    function: Literal["sum", "max", "last"]
    value: str
    include_current: bool = True


# SQL templates to evaluate each function over a window frame and to merge the result with the carry-in value.
_WINDOW_TEMPLATES = {"sum": "sum({})", "max": "max({})", "last": "last({}, true)"}
_MERGE_TEMPLATES = {
    "sum": "coalesce({carried}, 0) + coalesce({local}, 0)",
    "max": "greatest({carried}, {local})",
    "last": "coalesce({local}, {carried})",
}


def span_bits_for(df: DataFrame) -> int:
    """Choose span bits for ids and heights so that span size and span count are both about sqrt(row count)."""
    estimated_rows = estimate_input_bytes(df) // _BYTES_PER_ROW
    return min(
        max(estimated_rows.bit_length() // 2 + 1, _MIN_SPAN_BITS), _MAX_SPAN_BITS
    )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Estimate the hot keys from a sample. They only affect how work is partitioned, never the results."""
    sample = df.select(*key).sample(_SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS, seed=0)
    return pin(
        sample.groupBy(*key)
        .count()
        .filter(f"count >= {_SAMPLED_ROWS_PER_HOT_KEY}")
        .drop("count")
    )


def with_running(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False,
    span_bits: int | None = None,
    hot_keys: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key. The first `order` column must be an integer, and keys must be non-null.

    If most keys have few rows, pass `hot_keys` so that only those are split into spans.
    """
    span_key = [*key, "_span"]
    direction = " DESC" if descending else ""

    def window_sql(
        func: str,
        value: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        include_current: bool,
    ) -> str:
        return f"""{_WINDOW_TEMPLATES[func].format(value)} OVER (
            PARTITION BY {", ".join(keys)} ORDER BY {", ".join(name + direction for name in order_by)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND {"CURRENT ROW" if include_current else "1 PRECEDING"})"""

    def span_total_sql(aggregate: RunningAggregate) -> str:
        if aggregate.function != "last":
            return f"{aggregate.function}({aggregate.value})"
        sort_key = f"IF({aggregate.value} IS NULL, NULL, ({', '.join(order)}))"
        return f"{'min_by' if descending else 'max_by'}({aggregate.value}, {sort_key})"

    total_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, aggregate in aggregates.items():
        carry_col = f"_carried_{name}"
        local = window_sql(
            aggregate.function,
            aggregate.value,
            span_key,
            order,
            aggregate.include_current,
        )
        total_exprs.append(expr(f"{span_total_sql(aggregate)} AS {carry_col}"))
        carry_exprs.append(
            f"{window_sql(aggregate.function, carry_col, key, ['_span'], False)} AS {carry_col}"
        )
        result_exprs.append(
            f"{_MERGE_TEMPLATES[aggregate.function].format(carried=carry_col, local=local)} AS {name}"
        )

    spanned = to_split = df.withColumn(
        "_span", shiftright(order[0], span_bits or span_bits_for(df))
    )
    if hot_keys is not None:
        to_split = spanned.join(hot_keys, list(key), "left_semi")
        flagged = spanned.join(
            hot_keys.selectExpr("*", "true AS _is_hot"), list(key), "left"
        )
        spanned = flagged.withColumn("_span", expr("IF(_is_hot, _span, 0)"))
    carry_in = (
        to_split.groupBy(*span_key)
        .agg(*total_exprs)
        .selectExpr(*span_key, *carry_exprs)
        .filter(" OR ".join(f"_carried_{name} IS NOT NULL" for name in aggregates))
    )
    return spanned.join(carry_in, span_key, "left").selectExpr(
        *df.columns, *result_exprs
    )


def with_running_by_range(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    hot_keys: DataFrame,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like `with_running`, for any `order` type or distribution. Hot keys are range-partitioned into even spans."""
    ranged = df.join(hot_keys, list(key), "left_anti").withColumn("_range", lit(0))
    if not hot_keys.isEmpty():
        hot_df = df.join(hot_keys, list(key), "left_semi").repartitionByRange(
            *key, *order
        )
        # Range boundaries are sampled, so materialize to keep the partition ids stable.
        ranged = ranged.unionByName(
            materialize(hot_df.withColumn("_range", 2 * spark_partition_id()))
        )
    return with_running(
        ranged, key, ["_range", *order], span_bits=1, hot_keys=hot_keys, **aggregates
    ).drop("_range")


def with_dense_ids(
    df: DataFrame, column: str, order: Sequence[str], last_id: Column
) -> DataFrame:
    """Assign consecutive ids in `order`, starting at `last_id` + 1. The sort may evaluate `df` twice."""
    index_cols = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order).withColumns(index_cols))
    # The global window only processes one row per partition.
    offsets = (
        indexed.groupBy("_part")
        .agg(count("*").alias("size"), F.max("_place").alias("last"))
        .selectExpr("_part", "sum(size) OVER (ORDER BY _part) - last AS _shift")
    )
    numbered = indexed.join(broadcast(offsets), "_part").withColumn(
        column, last_id + expr("_place + _shift")
    )
    return numbered.drop(*index_cols, "_shift")


def join_as_of(
    probes: DataFrame,
    facts: DataFrame,
    key: Sequence[str],
    order_col: str,
    value: str,
    *,
    forward: bool = False,
    span_bits: int | None = None,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Add to each probe the `value` of its key's nearest fact strictly before it, or strictly after if `forward`.

    Both sides must have the integer column `order_col`. Facts with the same key and `order_col` must have the same
    `value`. Unmatched probes get null.
    """
    # Probes must sort before facts on ties, in either direction, to exclude exact matches.
    timeline = probes.withColumn("_tie", lit(forward)).unionByName(
        facts.select(*key, order_col, value, lit(not forward).alias("_tie")),
        allowMissingColumns=True,
    )
    nearest = RunningAggregate("last", value)
    filled = with_running(
        timeline,
        key,
        [order_col, "_tie"],
        descending=forward,
        span_bits=span_bits,
        hot_keys=hot_keys,
        _nearest=nearest,
    )
    return filled.filter(col("_tie") == forward).selectExpr(
        *probes.columns, f"_nearest AS {value}"
    )
