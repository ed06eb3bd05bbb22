"""Per-group prefix sums, using range partitioning to spread even heavily skewed groups evenly across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    ifnull,
    lit,
    spark_partition_id,
    struct,
)

from chainlake.sources.scratch import materialize


def assign_range_partitions(
    df: DataFrame, group_col: str, order: Sequence[str]
) -> DataFrame:
    """Range-partition by (`group_col`, `order`) and add the partition ID as `range`.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(group_col, *order).withColumn(
            "range", spark_partition_id()
        )
    )


def with_prefix_sums(
    partitioned_df: DataFrame, group_col: str, order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each value within its group. `group_col` must not contain nulls."""

    def preceding_frame(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    range_window = preceding_frame(Window.partitionBy(group_col).orderBy("range"))
    row_window = preceding_frame(Window.partitionBy(group_col, "range").orderBy(*order))
    totals = partitioned_df.groupBy(group_col, "range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = totals.select(
        group_col,
        "range",
        count("*").over(range_window).alias("ranges_before"),
        struct(*(F.sum(name).over(range_window).alias(name) for name in values)).alias(
            "carried"
        ),
    )
    # Only a partition's first group can start in an earlier partition, so this broadcasts at most one row for each.
    broadcast_offsets = broadcast(offsets.filter("ranges_before > 0"))
    sums = (
        (
            ifnull(col("carried")[name], lit(0))
            + ifnull(F.sum(value).over(row_window), lit(0))
        ).alias(name)
        for name, value in values.items()
    )
    return partitioned_df.join(broadcast_offsets, [group_col, "range"], "left").select(
        *partitioned_df.columns, *sums
    )
