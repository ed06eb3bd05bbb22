"""Jobs that rebuild the stored tables and their history by replaying the write journal."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainlake.operators import journal
from chainlake.sources.schemas import BLOCK_KEY, SCHEMAS, TRANSFER_KEY
from chainlake.sources.store import Store, Table
from chainlake.sources.tables import read_table

REPLAYED_BLOCKS = Table(
    "replayed_blocks",
    """chain_id BIGINT, hash STRING, number BIGINT, parent_hash STRING, block_time TIMESTAMP_NTZ,
    created_at TIMESTAMP_NTZ, processed_at TIMESTAMP_NTZ, is_canonical BOOLEAN, reorg_detected_at TIMESTAMP_NTZ,
    status STRING""",
    BLOCK_KEY,
    "number",
)
REPLAYED_TRANSFERS = Table(
    "replayed_transfers",
    SCHEMAS["stored_transfers"],
    TRANSFER_KEY,
    "block_number",
    ["tx_hash"],
)
INCOMPLETE_CALLS = Table("incomplete_calls", SCHEMAS["store_calls"])


def journal_replay_blocks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the block table from the journaled saves, processed markers, rollbacks, finalizations and deletes."""
    return _rebuild_table(
        Store(spark, store_dir), data_dir, journal.replay_blocks, REPLAYED_BLOCKS
    )


def journal_replay_transfers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the transfer table. A key may be rolled back, deleted and reinserted at another height."""
    return _rebuild_table(
        Store(spark, store_dir), data_dir, journal.replay_transfers, REPLAYED_TRANSFERS
    )


def journal_canonical_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which each block was canonical, for point-in-time queries of the store."""
    return journal.canonical_periods(read_table(spark, data_dir, "store_calls"))


def _rebuild_table(
    store: Store, data_dir: str, replay: Callable[[DataFrame], DataFrame], table: Table
) -> DataFrame:
    calls = read_table(store.spark, data_dir, "store_calls")
    with store.transaction() as transaction:
        rebuilt, _ = transaction.replace_all(
            {table: replay(calls), INCOMPLETE_CALLS: journal.incomplete_calls(calls)}
        )
    return rebuilt
