"""A transactional store of partitioned Parquet tables.

Each write creates new directories, one per partition, and a versioned commit file lists the directories of each
table. Readers use the latest commit, so transactions are atomic across tables. Updates are copy-on-write: changing a
row rewrites its partition, and the commit points to the new directory. Reads therefore scan plain files with no
merge step and rely on Spark for pruning. Files are never overwritten or deleted. Only one writer may run at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, lit

from chainlake.primitives.concurrency import run_concurrently
from chainlake.primitives.keyed import DELETED, diff_rows, semi_join, prune_to_values
from chainlake.primitives.ranges import point_ranges, prune_to_ranges, within_ranges
from chainlake.sources import files
from chainlake.sources.layout import (
    PartitionSpec,
    partition_by_time,
    height_partitions,
    partitioned_writer,
)
from chainlake.sources.schemas import BLOCK_KEY, SCHEMAS, TRANSFER_KEY
from chainlake.sources.scratch import materialize, shared_dir

# A partition is compacted into a single directory once it has more directories than this.
MAX_FOLDERS_PER_PARTITION = 8

_WRITE, _PART = "write_id", "part"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Rows are upserted if the table has a `key`, and appended otherwise.

    If `position` names a block height column, the table is partitioned by chain and height bucket. Otherwise it is
    partitioned by `split`, if set. Files are sorted by `order`, then height. The `lookups` columns have Bloom filters.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    position: str | None = None
    lookups: Sequence[str] = ()
    split: PartitionSpec | None = None
    order: Sequence[str] = ()

    @property
    def partitioning(self) -> dict[str, Column]:
        if self.position:
            return height_partitions(self.position)
        return {
            _PART: expr(f"ifnull({self.split.expression}, 0)" if self.split else "0")
        }

    def partitions_of(self, *dfs: DataFrame) -> set[str]:
        """Return the partition names for the rows in `dfs`, in the format used by commit files."""
        name = concat_ws(
            "/",
            *(
                concat(lit(f"{column}="), value)
                for column, value in self.partitioning.items()
            ),
        )
        return {
            row[0]
            for row in reduce(DataFrame.union, (df.select(name) for df in dfs))
            .distinct()
            .collect()
        }


BLOCKS = Table("stored_blocks", SCHEMAS["stored_blocks"], BLOCK_KEY, "number", ["hash"])
TRANSFERS = Table(
    "stored_transfers",
    SCHEMAS["stored_transfers"],
    TRANSFER_KEY,
    "block_number",
    ["tx_hash", "token_address"],
)
RUN_EVENTS = Table(
    "run_events", SCHEMAS["run_events"], split=partition_by_time("event_time", hours=1)
)
TIP_POLLS = Table(
    "tip_polls", SCHEMAS["tip_polls"], split=partition_by_time("polled_at", hours=1)
)


class Store:
    """A store at `root`, or a new one in the shared directory. `seeds` provide initial data for unwritten tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        seeds: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root or f"{shared_dir(spark)}/chainlake-store-{uuid4().hex}"
        self.seeds = seeds or {}
        # Directories are immutable, so cache scans to avoid repeating the file listing on every read.
        self.scan = lru_cache(32)(partial(_scan, spark, self.root))
        self._known_version = 0

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot as of `version` (default: latest). Version 0 is the state before the first commit."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, None)
        return Snapshot(
            self,
            version,
            **json.loads(files.read_text(self.spark, self._commit_path(version))),
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, batch_id: str | None = None) -> Iterator["Transaction"]:
        """Commit the `with` block's writes atomically, unless it raises. Streaming jobs pass their `batch_id`."""
        before = self.snapshot()
        transaction = Transaction(before)
        yield transaction
        commit = {
            "folders": transaction.after.folders,
            "last_batch": batch_id or before.last_batch,
        }
        files.publish_text(
            self.spark, self._commit_path(transaction.after.version), json.dumps(commit)
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no file listing is needed."""
        version, step = self._known_version, 1
        while step:
            if files.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of a store. `folders` maps each table name to its data directories."""

    store: Store
    version: int
    folders: dict[str, list[str]]
    last_batch: str | None

    def holds(self, table: Table) -> bool:
        return table.name in self.folders

    def has_rows(self, table: Table) -> bool:
        return bool(self.folders.get(table.name))

    def written_at(self, table: Table) -> int:
        """Return the version that wrote the table's most recent rows, or 0 if it has none."""
        return max(map(_parse_version, self.folders.get(table.name, ())), default=0)

    def scan(self, table: Table) -> DataFrame:
        """Read the table with its partition columns, so that filters can prune partitions."""
        if not self.holds(table) and table in self.store.seeds:
            return self.store.seeds[table]
        return self._scan(table).drop(_WRITE)

    def read(self, table: Table) -> DataFrame:
        return self.scan(table).drop(*table.partitioning)

    def read_located(self, table: Table, since: int) -> DataFrame:
        """Read the rows written after version `since`, with each row's directory in a `path` column."""
        df = self._scan(table, lambda folder: _parse_version(folder) > since)
        path_cols = [_WRITE, *table.partitioning]
        segments = (concat(lit(f"{column}="), column) for column in path_cols)
        return df.withColumn(
            "path", concat_ws("/", lit(f"{self.store.root}/{table.name}"), *segments)
        ).drop(*path_cols)

    def read_ranges(self, table: Table, ranges: DataFrame) -> DataFrame:
        """Read the rows with a height between `low` and `high`, inclusive. `ranges` has one row per chain."""
        if not self.has_rows(table) and table not in self.store.seeds:
            return self.read(table)
        return within_ranges(self.scan(table), ranges, "chain_id", table.position)

    def read_matching(
        self,
        table: Table,
        keys_df: DataFrame,
        on: Sequence[str],
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Semi-join the table with `keys_df`, using `on` as the join keys.

        Join keys that determine partitions or have Bloom filters are pushed down as scan filters. If all matches
        fall in known height ranges, pass those as `within` to prune by them instead.
        """
        df = self.scan(table)
        if self.has_rows(table):
            if within is not None or table.position in on:
                ranges = (
                    point_ranges(keys_df, table.position) if within is None else within
                )
                df = prune_to_ranges(df, ranges, table.position)
            elif table.split and table.split.source in on:
                df = prune_to_values(df, keys_df.withColumns(table.partitioning), _PART)
            elif lookup_col := next(
                (column for column in table.lookups if column in on), None
            ):
                df = prune_to_values(df, keys_df, lookup_col)
        return semi_join(df.drop(*table.partitioning), keys_df, on)

    def read_value(self, table: Table, value: Column) -> DataFrame:
        """Read the rows whose partition source column equals the constant `value`. Spark infers their partition."""
        predicate = (col(table.split.source) == value) & (
            col(_PART) == table.partitioning[_PART]
        )
        return self.scan(table).filter(predicate).drop(_PART)

    def read_changed(self, table: Table, version: int) -> DataFrame:
        """Read the rows written after `version`."""
        return self.read_located(table, version).drop("path")

    def read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions so that they can be rewritten."""
        return self._scan(
            table, lambda folder: _parse_partition(folder) in partitions
        ).drop(_WRITE, *table.partitioning)

    def _scan(
        self, table: Table, folder_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        return self.store.scan(
            table,
            table.schema,
            tuple(filter(folder_filter, self.folders.get(table.name, ()))),
        )


class Transaction:
    """A set of writes committed atomically. `before` is the starting snapshot, and `after` includes pending writes.

    Each write returns its rows read back from storage, including any extra columns, so that downstream steps do not
    recompute them.
    """

    def __init__(self, before: Snapshot):
        self.before = before
        self._store = before.store
        self._folders = dict(before.folders)

    @property
    def after(self) -> Snapshot:
        return Snapshot(
            self._store,
            self.before.version + 1,
            dict(self._folders),
            self.before.last_batch,
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df`."""
        self._folders[table.name] = []
        return self.replace_partitions(table, df, ())

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite multiple tables concurrently."""
        return run_concurrently(
            self._store.spark,
            *(partial(self.replace, table, df) for table, df in tables.items()),
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Drop the given partitions and append `df`, which may also contain rows for other partitions."""
        if not self.after.holds(table) and table in self._store.seeds:
            raise ValueError(
                f"the first write of the seeded table {table.name} must be replace or update"
            )
        write_dir = f"{_WRITE}={self.after.version}-{uuid4().hex}"
        path = f"{self._store.root}/{table.name}/{write_dir}"
        sort_cols = [*table.order, *filter(None, [table.position])]
        is_clustered = bool(table.order and not table.position)
        partitioned_writer(
            df, table.partitioning, sort_cols, table.lookups, is_clustered
        ).parquet(path)
        written = [
            f"{write_dir}/{name}"
            for name in files.partitions(
                self._store.spark, path, len(table.partitioning)
            )
        ]
        retained = [
            folder
            for folder in self._folders.get(table.name, ())
            if _parse_partition(folder) not in partitions
        ]
        self._folders[table.name] = retained + written
        return self._store.scan(table, df.schema.toDDL(), tuple(written)).drop(
            _WRITE, *table.partitioning
        )

    def add(
        self, table: Table, df: DataFrame, moved_from: DataFrame | None = None
    ) -> DataFrame:
        """Append `df`, or upsert it if the table has a key. Rows with DELETED set to true delete their keys.

        Existing rows are matched only within the partitions of `df` and `moved_from`.
        """
        if DELETED in df.columns or (table.key and self.after.has_rows(table)):
            df = materialize(df)
            self._upsert(
                table,
                df,
                table.partitions_of(df, *([] if moved_from is None else [moved_from])),
            )
        else:
            df = self.replace_partitions(table, df, ())
        counts = Counter(map(_parse_partition, self._folders[table.name]))
        if to_compact := {
            partition
            for partition, count in counts.items()
            if count > MAX_FOLDERS_PER_PARTITION
        }:
            self.replace_partitions(
                table, self.after.read_partitions(table, to_compact), to_compact
            )
        return df

    def add_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Append or upsert to multiple tables concurrently."""
        return run_concurrently(
            self._store.spark,
            *(partial(self.add, table, df) for table, df in tables.items()),
        )

    def add_either(
        self, df: DataFrame, condition: Column, table: Table, reject_table: Table
    ) -> list[DataFrame]:
        """Route rows matching `condition` to `table` and the rest to `reject_table`. `df` is computed only once."""
        df = materialize(df)
        return self.add_all(
            {
                table: df.filter(condition),
                reject_table: df.filter(~condition.eqNullSafe(True)),
            }
        )

    def update(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        affected: Callable[[], DataFrame],
        removes_keys: bool = False,
    ) -> DataFrame:
        """Apply `transform` to the rows returned by `affected`. It must leave any other row unchanged.

        With `removes_keys`, the transform may delete rows or move them to other heights. The first write to a table
        transforms its entire seed instead, so that the store no longer depends on the seed.
        """
        if not self.after.holds(table):
            return self.replace(table, transform(self.after.read(table)))
        if not removes_keys:
            return self.add(table, transform(affected()))
        old_df = materialize(affected())
        return self.add(
            table,
            diff_rows(old_df, transform(old_df).select(*old_df.columns), table.key),
            moved_from=old_df,
        )

    def _upsert(self, table: Table, changes: DataFrame, partitions: set[str]) -> None:
        """Write `changes`, rewriting those of `partitions` that contain a matching key."""
        if not partitions and self.after.holds(table):
            return
        to_rewrite = table.partitions_of(
            semi_join(self.after.read_partitions(table, partitions), changes, table.key)
        )
        unchanged = self.after.read_partitions(table, to_rewrite).join(
            changes, list(table.key), "left_anti"
        )
        upserts = (
            changes.filter(f"NOT {DELETED}") if DELETED in changes.columns else changes
        )
        self.replace_partitions(
            table, unchanged.unionByName(upserts.select(*unchanged.columns)), to_rewrite
        )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so that it can eliminate joins against it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix(f"{_WRITE}=").partition("-")[0])


def _scan(
    spark: SparkSession, root: str, table: Table, schema: str, folders: Sequence[str]
) -> DataFrame:
    schema = ", ".join(
        [
            schema,
            f"{_WRITE} STRING",
            *(f"{column} BIGINT" for column in table.partitioning),
        ]
    )
    if not folders:
        return empty_frame(spark, schema)
    base = f"{root}/{table.name}"
    return (
        spark.read.schema(schema)
        .option("basePath", base)
        .parquet(*(f"{base}/{folder}" for folder in folders))
    )
