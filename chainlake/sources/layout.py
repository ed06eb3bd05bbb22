"""Physical layout of Parquet tables, designed for partition pruning and data skipping.

Partition columns let Spark prune whole directories. They are added alongside a table's own columns, so each file is
self-contained. Within a file, rows are sorted so that statistics can exclude row groups and pages. Hash columns, which
do not benefit from sorting, use Parquet Bloom filters.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import expr

from chainlake.functions.hexes import apply_with_packed_hex
from chainlake.sources.files import estimate_input_bytes

HEIGHTS_PER_BUCKET = 10_000

CHAIN, HEIGHT_BUCKET = HEIGHT_PARTITIONS = "chain", "height_bucket"

# Chain data is mostly hex digits. Zstandard needs about four bits per digit, versus eight for Parquet's default codec.
HEX_CODEC = "zstd"

# At this false positive rate, looking up a block's few hundred keys needlessly reads one row group in a few hundred.
# The row limit ensures that a default-size Bloom filter can hold all keys of a row group at that rate.
_BLOOM_ERROR_RATE = 1e-5
_ROWS_PER_BLOOM_FILTER = 250_000

# Rebalancing would coalesce an input this small into a single task, which would write all files sequentially.
_SMALL_INPUT_BYTES = 8 << 20
_SMALL_WRITERS = 8


class PartitionSpec(NamedTuple):
    """Partitioning for tables without block heights: an integer `expression` over the column `source`."""

    source: str
    expression: str


def partition_by_time(column: str, hours: int) -> PartitionSpec:
    return PartitionSpec(
        column, f"(unix_date(date({column})) * 24L + hour({column})) DIV {hours}"
    )


def partition_by_hash(column: str, num_partitions: int) -> PartitionSpec:
    return PartitionSpec(column, f"pmod(xxhash64({column}), {num_partitions})")


def height_bucket(height: str) -> Column:
    """Return the height floor-divided by the bucket size. Null heights map to bucket 0."""
    return expr(
        f"ifnull({height} DIV {HEIGHTS_PER_BUCKET} - int({height} % {HEIGHTS_PER_BUCKET} < 0), 0)"
    )


def height_partitions(height: str) -> dict[str, Column]:
    return {CHAIN: expr("ifnull(chain_id, 0)"), HEIGHT_BUCKET: height_bucket(height)}


def with_topic0(logs: DataFrame) -> DataFrame:
    """Copy each log's event signature to a top-level column. Parquet has no predicate pushdown on array elements."""
    return logs.withColumn("topic0", expr("lower(get(topics, 0))"))


def partitioned_writer(
    df: DataFrame,
    partitions: Mapping[str, Column],
    order: Sequence[str] = (),
    lookups: Sequence[str] = (),
    is_clustered: bool = False,
) -> DataFrameWriter:
    """Return a writer that produces one file per partition, or several for a large partition.

    If `is_clustered`, the files of a partition cover non-overlapping ranges of `order`.
    """
    df = df.withColumns(partitions)
    keys = [*partitions, *order]
    if estimate_input_bytes(df) <= _SMALL_INPUT_BYTES:
        df = df.repartition(_SMALL_WRITERS, *partitions).sortWithinPartitions(*keys)
    elif is_clustered:
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    else:
        df = apply_with_packed_hex(
            df,
            lambda packed: packed.hint("rebalance", *partitions).sortWithinPartitions(
                *keys
            ),
            keys,
        )
    writer = df.write.partitionBy(*partitions).option("compression", HEX_CODEC)
    for column in lookups:
        writer.option(f"parquet.bloom.filter.enabled#{column}", True)
        writer.option(f"parquet.bloom.filter.fpp#{column}", _BLOOM_ERROR_RATE)
        # Parquet builds candidate filters of several sizes and keeps the smallest that fits, so small files stay small.
        writer.option(f"parquet.bloom.filter.candidates.number#{column}", 8)
        writer.option("parquet.bloom.filter.adaptive.enabled", True)
        writer.option("parquet.block.row.count.limit", _ROWS_PER_BLOOM_FILTER)
    return writer
