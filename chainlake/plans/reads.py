"""Client reads: queued lookups, pagination and range queries, plus predefined views of the store."""

from pyspark.sql import DataFrame, SparkSession

from chainlake.operators import reads
from chainlake.operators.logs import filter_by_signature
from chainlake.sources.store import BLOCKS, TRANSFERS
from chainlake.sources.tables import read_feed, read_for_lookup, read_table, read_tables


def blocks_by_id_or_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve queued block lookups by id and by hash."""
    requests = read_table(spark, data_dir, "read_requests")
    lookup_keys = _requested_values(
        requests, "block_by_id", "block_id AS id"
    ), _requested_values(requests, "block_by_hash", "hash")
    return reads.blocks_by_id_or_hash(
        requests, *read_for_lookup(spark, data_dir, BLOCKS, *lookup_keys)
    )


def blocks_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve queued canonical block lookups by height."""
    return reads.blocks_by_number(
        *read_tables(spark, data_dir, "read_requests", "stored_blocks")
    )


def transfers_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve queued transfer lookups by transaction hash and log index."""
    requests = read_table(spark, data_dir, "read_requests")
    lookup_keys = _requested_values(requests, "transfer_by_key", "hash AS tx_hash")
    return reads.transfers_by_key(
        requests, *read_for_lookup(spark, data_dir, TRANSFERS, lookup_keys)
    )


def block_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the requested pages of canonical blocks, newest first, at any offset."""
    return reads.block_pages(
        *read_tables(spark, data_dir, "read_requests", "stored_blocks")
    )


def transfer_pages_by_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the requested pages of a transaction's transfers, in log order."""
    requests = read_table(spark, data_dir, "read_requests")
    lookup_keys = _requested_values(requests, "list_transfers", "hash AS tx_hash")
    return reads.transfer_pages(
        requests, *read_for_lookup(spark, data_dir, TRANSFERS, lookup_keys)
    )


def logs_in_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs of the node's current blocks in each requested height range, regardless of topic."""
    logs = read_feed(spark, data_dir, "raw_logs")
    headers = read_feed(spark, data_dir, "raw_blocks")
    return reads.logs_in_ranges(
        read_table(spark, data_dir, "read_requests"), logs, headers
    )


def transfer_logs_in_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs with the Transfer signature in each requested range, for both fungible tokens and NFTs."""
    logs = read_feed(spark, data_dir, "raw_logs")
    headers = read_feed(spark, data_dir, "raw_blocks")
    return reads.logs_in_ranges(
        read_table(spark, data_dir, "read_requests"), filter_by_signature(logs), headers
    )


def headers_in_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node's current headers in each requested height range."""
    requests = read_table(spark, data_dir, "read_requests")
    return reads.headers_in_ranges(requests, read_feed(spark, data_dir, "raw_blocks"))


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chain's row counts and its latest canonical, processed and finalized heights."""
    return reads.store_status(
        *read_tables(spark, data_dir, "stored_blocks", "stored_transfers")
    )


def final_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the canonical transfers in finalized canonical blocks, which are safe for downstream systems to use."""
    return reads.final_transfers(
        *read_tables(spark, data_dir, "stored_transfers", "stored_blocks")
    )


def _requested_values(requests: DataFrame, op: str, value_expr: str) -> DataFrame:
    return requests.filter(f"op = '{op}'").selectExpr(value_expr)
