"""Read-optimized copies of the stored tables."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, lower, xxhash64

from chainlake.operators import reads, tokens
from chainlake.primitives.concurrency import run_concurrently
from chainlake.primitives.keyed import diff_rows
from chainlake.primitives.ranges import MAX_POSITION, prune_to_ranges
from chainlake.sources.layout import partition_by_hash, height_bucket
from chainlake.sources.schemas import TRANSFER_COLUMNS, TRANSFER_KEY
from chainlake.sources.scratch import materialize, pin
from chainlake.sources.store import (
    BLOCKS,
    TRANSFERS,
    Snapshot,
    Store,
    Table,
    Transaction,
)
from chainlake.sources.tables import read_tables, seeded_store

PUBLISHED_BLOCKS = replace(BLOCKS, name="published_blocks")
PUBLISHED_TRANSFERS = replace(TRANSFERS, name="published_transfers")
PUBLISHED_MANIFEST = Table(
    "published_manifest",
    """table_name STRING, chain_id BIGINT, bucket BIGINT, row_count BIGINT, canonical_count BIGINT, min_height BIGINT,
    max_height BIGINT, fingerprint DECIMAL(38, 0), path STRING""",
)
SERVED_TRANSFERS = replace(TRANSFERS, name="served_transfers")
TOKEN_HISTORY = Table(
    "token_history",
    """chain_id BIGINT, token_address STRING, position BIGINT, block_number BIGINT, tx_hash STRING, log_index INT,
    from_address STRING, to_address STRING, value STRING, block_time TIMESTAMP_NTZ, is_final BOOLEAN""",
    split=partition_by_hash("token_address", 16),
    order=["token_address", "chain_id", "position"],
)
TOKENLESS_TRANSFERS = replace(TRANSFERS, name="tokenless_transfers", lookups=())

_BUCKET_KEY = ["chain_id", "bucket"]


def publish_height_buckets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish blocks and transfers as plain Parquet, partitioned by chain and bucket of 10,000 heights.

    The store's PUBLISHED_MANIFEST lists the `path` of each bucket; together these paths contain each row exactly once.
    Republishing writes only changed buckets, to new directories, and leaves the old ones in place for existing
    readers. Return the manifest, whose statistics are computed from the written files.
    """
    tables = {
        "blocks": (BLOCKS, PUBLISHED_BLOCKS),
        "transfers": (TRANSFERS, PUBLISHED_TRANSFERS),
    }
    with seeded_store(
        spark, store_dir, data_dir, BLOCKS, TRANSFERS
    ).transaction() as transaction:
        manifests = run_concurrently(
            spark,
            *(
                partial(_publish_table, transaction, name, *pair)
                for name, pair in tables.items()
            ),
        )
        transaction.replace(
            PUBLISHED_MANIFEST, reduce(DataFrame.unionByName, manifests)
        )
    return transaction.after.read(PUBLISHED_MANIFEST).drop("fingerprint", "path")


def transfer_serving_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load transfers into a store optimized for key and height lookups, and serve the queued reads from it."""
    transfers, requests = read_tables(
        spark, data_dir, "stored_transfers", "read_requests"
    )
    store = Store(spark, store_dir)
    load_transfers(store, transfers)
    return serve_transfers(store.snapshot(), requests)


def token_transfer_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write every token's canonical transfers in chain order, with time and finality, for `read_token_history`.

    Transfers with no token address are written to the store's TOKENLESS_TRANSFERS. Return the full history.
    """
    transfers, blocks = read_tables(
        spark, data_dir, "stored_transfers", "stored_blocks"
    )
    tokenless = transfers.filter("is_canonical AND ifnull(token_address, '') = ''")
    with Store(spark, store_dir).transaction() as transaction:
        transaction.replace_all(
            {
                TOKEN_HISTORY: tokens.transfer_history(transfers, blocks),
                TOKENLESS_TRANSFERS: tokenless,
            }
        )
    return transaction.after.read(TOKEN_HISTORY)


def read_token_history(
    snapshot: Snapshot,
    chain_id: int,
    token_address: str,
    min_position: int = 1,
    max_position: int = MAX_POSITION,
) -> DataFrame:
    """Return a token's transfers within the inclusive position range. `token_address` is case-insensitive."""
    history = snapshot.read_value(TOKEN_HISTORY, lower(lit(token_address)))
    return history.filter(
        (col("chain_id") == chain_id)
        & col("position").between(min_position, max_position)
    )


def load_transfers(store: Store, transfers: DataFrame) -> None:
    """Upsert transfers as is, one row per key. Only buckets with new or changed rows are written."""
    with store.transaction() as transaction:
        if transaction.before.has_rows(SERVED_TRANSFERS):
            existing = materialize(
                transaction.before.read_matching(
                    SERVED_TRANSFERS, transfers, TRANSFER_KEY
                )
            )
            transaction.add(
                SERVED_TRANSFERS,
                diff_rows(existing, transfers, TRANSFER_KEY),
                moved_from=existing,
            )
        else:
            transaction.add(SERVED_TRANSFERS, transfers)


def serve_transfers(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    """Return the transfers for each request, skipping row groups by key (Bloom filters) and partitions by height."""
    keys = requests.filter("op = 'transfer_by_key'").selectExpr(
        "request_id", "hash AS tx_hash", "log_index", "chain_id"
    )
    key_matches = snapshot.read_matching(SERVED_TRANSFERS, keys, TRANSFER_KEY).join(
        keys, TRANSFER_KEY
    )
    range_candidates = prune_to_ranges(
        snapshot.scan(SERVED_TRANSFERS),
        reads.requested_ranges(requests),
        "block_number",
    )
    responses = (
        df.selectExpr("request_id", f"'{op}' AS op", *TRANSFER_COLUMNS, "is_canonical")
        for op, df in (
            ("transfer_by_key", key_matches),
            ("logs_in_range", reads.transfers_in_ranges(requests, range_candidates)),
        )
    )
    return reduce(DataFrame.union, responses)


def _publish_table(
    transaction: Transaction, name: str, source: Table, published: Table
) -> DataFrame:
    """Incrementally refresh a published table and return its manifest entries."""
    before = transaction.before
    source_df = transaction.before.read(source)
    existing_manifest = before.read(PUBLISHED_MANIFEST).filter(
        col("table_name") == name
    )
    if before.has_rows(published):
        summaries = _summarize_buckets(source_df, source.position).unionByName(
            existing_manifest.drop("table_name", "path")
        )
        changed_buckets = (
            summaries.groupBy(*summaries.columns).count().filter("count = 1")
        )
        changed_buckets = pin(
            changed_buckets.selectExpr(*_BUCKET_KEY, f"min_height AS {source.position}")
        )
        to_rewrite = source_df.withColumn(
            "bucket", height_bucket(source.position)
        ).join(changed_buckets, _BUCKET_KEY, "left_semi")
        transaction.replace_partitions(
            published,
            to_rewrite.select(*source_df.columns),
            published.partitions_of(changed_buckets),
        )
        existing_manifest = existing_manifest.join(
            changed_buckets, _BUCKET_KEY, "left_anti"
        )
    else:
        transaction.replace(published, source_df)
    written = transaction.after.read_located(published, since=before.version)
    return existing_manifest.unionByName(
        _summarize_buckets(written, source.position, "path").withColumn(
            "table_name", lit(name)
        )
    )


def _summarize_buckets(
    df: DataFrame, height_column: str, *extra_keys: str
) -> DataFrame:
    """Compute statistics and a fingerprint per bucket. Null flags are hashed too, because `xxhash64` skips nulls."""
    hash_columns = [name for name in df.columns if name not in extra_keys]
    row_hash = xxhash64(*hash_columns, *map(isnull, hash_columns)).cast(
        "decimal(28, 0)"
    )
    return df.groupBy(
        "chain_id", height_bucket(height_column).alias("bucket"), *extra_keys
    ).agg(
        expr("count(*) AS row_count"),
        expr("count_if(is_canonical) AS canonical_count"),
        expr(f"min({height_column}) AS min_height"),
        expr(f"max({height_column}) AS max_height"),
        F.sum(row_hash).alias("fingerprint"),
    )
