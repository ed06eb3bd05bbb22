"""Partition incoming feeds by chain and height so that range reads open only the relevant files."""

from pyspark.sql import DataFrame, SparkSession

from chainlake.operators import reads
from chainlake.operators.logs import filter_by_signature
from chainlake.sources.layout import with_topic0
from chainlake.sources.schemas import SCHEMAS
from chainlake.sources.store import Store, Table, Transaction
from chainlake.sources.tables import read_table, stream_table
from chainlake.streaming.runner import Polling, follow

LANDED_HEADERS = Table("landed_headers", SCHEMAS["raw_blocks"], position="number")
LANDED_LOGS = Table(
    "landed_logs",
    f"{SCHEMAS['raw_logs']}, topic0 STRING",
    position="block_number",
    order=["topic0"],
)


def log_serving_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Store the raw feeds by chain, height and event, then serve the queued range requests for Transfer logs."""
    store = Store(spark, store_dir)
    feed = {
        "headers": stream_table(spark, data_dir, "raw_blocks"),
        "logs": stream_table(spark, data_dir, "raw_logs"),
    }
    follow(feed, store, file_feeds, LANDED_LOGS, polling)
    snapshot = store.snapshot()
    return reads.logs_in_ranges(
        read_table(spark, data_dir, "read_requests"),
        filter_by_signature(snapshot.scan(LANDED_LOGS)),
        snapshot.scan(LANDED_HEADERS),
    )


def file_feeds(transaction: Transaction, headers: DataFrame, logs: DataFrame) -> None:
    """Append raw headers and logs, including duplicate and malformed records."""
    transaction.add_all({LANDED_HEADERS: headers, LANDED_LOGS: with_topic0(logs)})
