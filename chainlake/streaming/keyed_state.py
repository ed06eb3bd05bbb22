"""Look up existing rows by key without scanning all heights.

A transaction can be mined again after a fork, and a log can be redelivered at any time, so a stream must check every
new key against its full history. To support this, Spark's RocksDB state store keeps one small entry per hash: the
minimum and maximum height at which it has been seen. There is no watermark, so entries never expire and late rows are
not dropped. A batch costs one lookup per key. Nearly every hash has a single height. Only hashes with multiple heights
are emitted to the KEY_HEIGHT_RANGES table, where later batches look them up by height.

State is keyed by a 64-bit digest. A collision causes extra heights to be read but does not affect results.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from chainlake.primitives.keyed import semi_join
from chainlake.primitives.ranges import MAX_POSITION, bounding_ranges, point_ranges
from chainlake.sources.store import Snapshot, Table, Transaction

KEY_HEIGHT_RANGES = Table(
    "key_spans",
    "digest BIGINT, chain_id BIGINT, lowest BIGINT, highest BIGINT",
    position="highest",
)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each batch's changes to the checkpoint.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition preallocates megabytes of disk space, regardless of its size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}
_settings_lock = Lock()


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context. Existing session settings take precedence."""
    with _settings_lock:
        missing_settings = {
            name: value
            for name, value in _ROCKSDB_STATE_CONFIG.items()
            if spark.conf.get(name, None) is None
        }
        try:
            for name, value in missing_settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in missing_settings:
                spark.conf.unset(name)


def key_spans(
    stream: DataFrame, key: str = "tx_hash", height: str = "block_number"
) -> DataFrame:
    """Return a stateful stream of KEY_HEIGHT_RANGES rows for each batch's hashes that have been seen at multiple heights."""
    grouped = stream.groupBy(xxhash64(key).alias("digest"), "chain_id")
    return grouped.agg(
        F.min(height).alias("lowest"), F.max(height).alias("highest")
    ).filter("lowest < highest")


def heights_of(
    snapshot: Snapshot,
    probes: DataFrame,
    key: str = "tx_hash",
    height: str = "block_number",
) -> DataFrame:
    """Return height ranges covering every row the stream has seen for the hashes in `probes`."""
    probe_ranges = point_ranges(probes, height)
    if not snapshot.has_rows(KEY_HEIGHT_RANGES):
        return probe_ranges
    key_ranges = snapshot.read_ranges(
        KEY_HEIGHT_RANGES,
        bounding_ranges(probes, "chain_id", height).withColumn(
            "high", lit(MAX_POSITION)
        ),
    )
    digests = probes.select(xxhash64(key).alias("digest"), "chain_id")
    return probe_ranges.union(
        semi_join(key_ranges, digests, digests.columns).select(
            "chain_id", "lowest", "highest"
        )
    )


def lookup_existing_rows(
    transaction: Transaction, table: Table, probes: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the pre-batch rows that match `probes` on `join_keys`. The first join key must be the tracked hash.

    `probes` must have its heights in the `table.position` column, and the batch's key height ranges must already be added.
    """
    if not transaction.before.has_rows(table):
        return transaction.before.read(table)
    height_ranges = heights_of(transaction.after, probes, join_keys[0], table.position)
    return transaction.before.read_matching(
        table, probes, join_keys, within=height_ranges
    )
