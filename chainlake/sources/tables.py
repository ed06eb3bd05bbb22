"""Readers and writers for input tables. Each table is a Parquet file or directory named `<table>.parquet`.

A directory may use any partitioning. Headers and logs written by this library are partitioned by chain and height.

The data directory can also be a store. Jobs then read blocks and transfers from its latest commit, and read events
and polls as the union of the rows committed by the service and those in the input files.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamReader

from chainlake.primitives.keyed import prune_to_values
from chainlake.sources import files, layout
from chainlake.sources.schemas import SCHEMAS
from chainlake.sources.scratch import broadcast_if_small
from chainlake.sources.store import (
    BLOCKS,
    RUN_EVENTS,
    TIP_POLLS,
    TRANSFERS,
    Snapshot,
    Store,
    Table,
    empty_frame,
)

MANUALLY_MAINTAINED_TABLES = ("chain_settings", "watched_addresses")
FEED_HEIGHT_COLUMNS = {"raw_blocks": "number", "raw_logs": "block_number"}

# A stream processes a large backlog in micro-batches of this size, committing each as it completes.
MAX_BYTES_PER_BATCH = 256 << 30


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables. All store-backed tables are read from the same snapshot."""
    snapshot = Store(spark, data_dir).snapshot()
    return [_read(snapshot, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    (df,) = read_tables(spark, data_dir, name)
    return df


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read headers or logs for filtering with `within_ranges`.

    If the table is partitioned by chain and height, the result includes the partition columns, plus `topic0` for logs.
    """
    schema = SCHEMAS[name] + (", topic0 STRING" if name == "raw_logs" else "")
    df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    return (
        df
        if tuple(df.columns[-2:]) == layout.HEIGHT_PARTITIONS
        else _select_declared_columns(df, name)
    )


def read_for_lookup(
    spark: SparkSession, data_dir: str, table: Table, *lookup_dfs: DataFrame
) -> list[DataFrame]:
    """Return one scan of `table` for each single-column DataFrame of lookup values in `lookup_dfs`.

    Committed tables have Bloom filters, so most non-matching rows are skipped.
    """
    snapshot = Store(spark, data_dir).snapshot()
    df = _read(snapshot, table.name)
    return [
        prune_to_values(df, values, *values.columns) if snapshot.holds(table) else df
        for values in lookup_dfs
    ]


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    table_exists = files.exists(spark, f"{data_dir}/{name}.parquet")
    return (
        _scan(spark, data_dir, name)
        if table_exists
        else empty_frame(spark, SCHEMAS[name])
    )


def read_with_default(
    spark: SparkSession, data_dir: str, name: str, column: str, default: str
) -> DataFrame:
    """Read an input table, using `default` where a file lacks the string `column`. `is_defaulted` flags those rows."""
    schema = empty_frame(spark, SCHEMAS[name]).schema
    sentinel = uuid4().hex
    # The Parquet reader returns this sentinel instead of null for files that lack the column.
    schema[column].metadata = {"EXISTS_DEFAULT": f"'{sentinel}'"}
    df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    is_missing = col(column).eqNullSafe(sentinel)
    return df.withColumns(
        {
            column: when(is_missing, default).otherwise(col(column)),
            "is_defaulted": is_missing,
        }
    )


def stream_reader(spark: SparkSession, is_limited: bool = True) -> DataStreamReader:
    # By default, Spark would ignore a file moved in with a modification time more than a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        if is_limited
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, is_limited: bool = True
) -> DataFrame:
    """Read a table as a file stream. If `is_limited` is false, each micro-batch includes all available files."""
    reader = stream_reader(spark, is_limited).schema(SCHEMAS[name])
    path = f"{data_dir}/{name}.parquet"
    partition_cols = (
        spark.read.schema("_ INT").parquet(path).columns
        if files.exists(spark, path)
        else []
    )
    if set(partition_cols) & set(_column_names(name)):
        return _select_declared_columns(reader.parquet(path), name)
    # The file source rejects a path to a single file or a directory that does not exist yet, but accepts a glob.
    return reader.option("recursiveFileLookup", True).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def create_missing_tables(spark: SparkSession, data_dir: str) -> None:
    """Create an empty table for each input table missing from the data directory."""
    for name, schema in SCHEMAS.items():
        empty_frame(spark, schema).write.mode("ignore").parquet(
            f"{data_dir}/{name}.parquet"
        )


def append_to_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Append `df` to a table stored as a directory. Only the columns declared in its schema are written.

    Headers and logs are partitioned by chain and height, unless the table already has data in another layout.
    """
    spark = df.sparkSession
    df = df.to(empty_frame(spark, SCHEMAS[name]).schema)
    writer = df.write
    if height_col := FEED_HEIGHT_COLUMNS.get(name):
        existing = read_feed(spark, data_dir, name)
        if layout.HEIGHT_BUCKET in existing.columns or existing.isEmpty():
            df, sort_cols = (
                (layout.with_topic0(df), ["topic0", height_col])
                if name == "raw_logs"
                else (df, [height_col])
            )
            writer = layout.partitioned_writer(
                df, layout.height_partitions(height_col), sort_cols
            )
    writer.mode("append").parquet(f"{data_dir}/{name}.parquet")


def seeded_store(
    spark: SparkSession, store_dir: str | None, data_dir: str, *tables: Table
) -> Store:
    """Open a store, seeding any unwritten `tables` from the input tables of the same names."""
    snapshot = Store(spark, store_dir).snapshot()
    unwritten = [table for table in tables if not snapshot.holds(table)]
    seeds = read_tables(spark, data_dir, *(table.name for table in unwritten))
    return Store(spark, snapshot.store.root, dict(zip(unwritten, seeds)))


def _read(snapshot: Snapshot, name: str) -> DataFrame:
    spark = snapshot.store.spark
    data_dir = snapshot.store.root
    for table in (BLOCKS, TRANSFERS, RUN_EVENTS, TIP_POLLS):
        if table.name == name and snapshot.holds(table):
            committed = snapshot.read(table)
            return (
                committed
                if table.key
                else committed.unionByName(read_optional_table(spark, data_dir, name))
            )
    return _scan(spark, data_dir, name)


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    df = _select_declared_columns(spark.read.schema(SCHEMAS[name]).parquet(path), name)
    return broadcast_if_small(df, path) if name in MANUALLY_MAINTAINED_TABLES else df


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in schema order. Spark puts partition columns last and adds undeclared ones."""
    return df.selectExpr(*_column_names(name))


def _column_names(name: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[name].split(",")]
