"""Deduplication, upserts and sums by key. Every aggregation uses a map-side combine before the shuffle."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, posexplode, struct

from chainlake.functions import amounts

# Tombstone column that marks a key as deleted in a changeset.
DELETED = "_deleted"

MAX_PUSHED_VALUES = 4096

_ID_SHARDS = 4096


def first_by(df: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the first row per key, ordered by `order`."""
    return _pick_row_per_key(df, key, order, min_by)


def last_by(df: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the last row per key, ordered by `order`."""
    return _pick_row_per_key(df, key, order, max_by)


def _pick_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in key)
    sort_key = order[0] if len(order) == 1 else struct(*order)
    return (
        df.groupBy(*key)
        .agg(agg_func(expr(f"struct({value_columns})"), sort_key).alias("_row"))
        .selectExpr(*key, "_row.*")
    )


def max_id_subquery(df: DataFrame, column: str = "id") -> Column:
    """Return a scalar subquery for the maximum id, or 0 if there is none."""
    return df.agg(expr(f"coalesce(max({column}), 0)")).scalar()


def generate_surrogate_ids(key: Sequence[str], max_id: Column) -> Column:
    """Generate unique ids above `max_id` for rows with a unique key. The ids are deterministic across task retries.

    Rows are hashed into shards that are numbered independently, so the ids have few gaps and need no global sort.
    """
    key_columns = ", ".join(key)
    shard = f"pmod(xxhash64({key_columns}), {_ID_SHARDS})"
    row_index = f"row_number() OVER (PARTITION BY {shard} ORDER BY {key_columns}) - 1L"
    return max_id + expr(f"1 + ({row_index}) * {_ID_SHARDS} + {shard}")


def allow_skew_join(df: DataFrame) -> DataFrame:
    """Hide from the planner that an aggregation or join result is partitioned by its first column.

    Adaptive query execution splits skewed join partitions only if both sides come directly from a shuffle and the
    next operator does not rely on the join's partitioning. When keys can be skewed, this is worth the cost of
    the extra shuffle.
    """
    key = df.columns[0]
    return df.withColumn(key, expr(f"explode(array({key}))"))


def semi_join(df: DataFrame, lookup_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left semi join `df` with `lookup_keys` on the given columns. Either side may be skewed."""
    matched = df.join(
        allow_skew_join(lookup_keys.select(*on).distinct()), list(on), "left_semi"
    )
    return allow_skew_join(matched).selectExpr(*df.columns)


def prune_to_values(df: DataFrame, lookup_keys: DataFrame, column: str) -> DataFrame:
    """Push down an IN filter on `column` before a join, unless `lookup_keys` has too many distinct values.

    This lets Spark prune partitions and Parquet skip row groups whose Bloom filter or dictionary has no match.
    """
    values = [
        row[0]
        for row in lookup_keys.select(column)
        .dropna()
        .distinct()
        .take(MAX_PUSHED_VALUES + 1)
    ]
    return (
        df.where(col(column).isin(values)) if len(values) <= MAX_PUSHED_VALUES else df
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def upsert_rows(df: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `df`, replacing rows with a matching key and inserting the rest."""
    unchanged = df.join(updates.select(*key), list(key), "left_anti")
    return unchanged.selectExpr(*df.columns).unionByName(updates)


def diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changeset from `old` to `new`: inserted and updated rows, plus deleted rows flagged as DELETED."""
    rows_equal = expr(
        " AND ".join(f"new.{name} <=> old.{name}" for name in new.columns)
    )
    upserts = new.alias("new").join(old.alias("old"), rows_equal, "left_anti")
    deletes = old.join(new.select(*key), list(key), "left_anti")
    return upserts.withColumn(DELETED, lit(False)).unionByName(
        deletes.withColumn(DELETED, lit(True))
    )


def cogroup(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames that may share lineage, re-aliasing the right side to avoid ambiguous columns."""
    return left.groupBy(*key).cogroup(right.toDF(*right.columns).groupBy(*key))


def exact_sums(df: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Sum a column of decimal strings per key with arbitrary precision. Values may be negative."""
    exploded_limbs = posexplode(
        amounts.split_limbs(f"trim(LEADING '-' FROM {column})")
    ).alias("place", "digits")
    signed_limb = expr(
        f"CAST(digits AS DECIMAL(30, 0)) * IF(startswith({column}, '-'), -1Y, 1Y)"
    )
    return (
        df.select(*key, column, exploded_limbs)
        .groupBy(*key, "place")
        .agg(F.sum(signed_limb).alias("limb"))
        .groupBy(*key)
        .agg(expr("sort_array(collect_list(struct(place, limb))).limb AS limbs"))
        .select(*key, amounts.join_limbs("limbs").alias(column))
    )
