"""Ingestion jobs that parse raw node responses into typed, validated tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chainlake.operators import logs, rpc
from chainlake.primitives.concurrency import run_concurrently
from chainlake.primitives.keyed import allow_skew_join, union_by_name
from chainlake.sources.layout import HEX_CODEC, partition_by_time, with_topic0
from chainlake.sources.schemas import SCHEMAS
from chainlake.sources.scratch import materialize
from chainlake.sources.store import Store, Table, Transaction
from chainlake.sources.tables import read_table

_BY_DAY = partition_by_time("received_at", hours=24)
_BY_WEEK = partition_by_time("received_at", hours=7 * 24)

NODE_ANSWERS = Table(
    "node_answers",
    "response_id BIGINT, chain_id BIGINT, rpc_method STRING, received_at TIMESTAMP_NTZ, outcome STRING",
    split=_BY_DAY,
)
NODE_TIPS = Table(
    "node_tips",
    "response_id BIGINT, chain_id BIGINT, tip BIGINT, received_at TIMESTAMP_NTZ",
    split=_BY_WEEK,
)
NODE_HEADERS = Table(
    "node_headers",
    """response_id BIGINT, chain_id BIGINT, number BIGINT, hash STRING, parent_hash STRING, block_time TIMESTAMP_NTZ,
    unix_time BIGINT""",
    position="number",
)
NODE_LOGS = Table(
    "node_logs",
    """response_id BIGINT, position INT, chain_id BIGINT, block_number BIGINT, block_hash STRING, tx_hash STRING,
    log_index INT, address STRING, topics ARRAY<STRING>, data STRING, topic0 STRING""",
    position="block_number",
    order=["topic0"],
)
QUARANTINED_RESPONSES = Table(
    "quarantined_responses",
    """response_id BIGINT, position INT, chain_id BIGINT, rpc_method STRING, asked_number BIGINT, reason STRING,
    body STRING, received_at TIMESTAMP_NTZ""",
    split=_BY_WEEK,
)
VALID_LOGS = Table("valid_logs", SCHEMAS["raw_logs"], position="block_number")
QUARANTINED_LOGS = Table(
    "quarantined_logs",
    f"{SCHEMAS['raw_logs']}, deliveries BIGINT, reason STRING",
    ["seq"],
    split=_BY_WEEK,
)


class ParsedResponses(NamedTuple):
    """Outcomes, valid headers and logs, and all `rpc.parse_log_entries` rows of newly ingested responses."""

    outcomes: DataFrame
    headers: DataFrame
    logs: DataFrame
    entries: DataFrame


def rpc_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify RPC responses as usable, empty, malformed, retryable or fatal, to determine what to refetch."""
    return rpc.classify_responses(read_table(spark, data_dir, "rpc_responses"))


def rpc_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header and log requests that never received a usable response."""
    return rpc.find_failed_calls(read_table(spark, data_dir, "rpc_responses"))


def ingest_rpc_tips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest chain tips from JSON-RPC responses into a typed table, and quarantine invalid responses."""
    return _land_responses(Store(spark, store_dir), data_dir, rpc.parse_tips, NODE_TIPS)


def ingest_rpc_blocks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest block headers from JSON-RPC responses into a typed table, and quarantine invalid responses."""
    return _land_responses(
        Store(spark, store_dir), data_dir, rpc.parse_headers, NODE_HEADERS
    ).drop("unix_time")


def ingest_rpc_logs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest logs from JSON-RPC responses into a typed table, and quarantine invalid responses and entries."""
    store = Store(spark, store_dir)
    return _land_responses(
        store, data_dir, lambda df: with_topic0(rpc.parse_logs(df)), NODE_LOGS
    ).drop("topic0")


def quarantine_raw_logs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw logs and split them into valid and quarantined. Returns the quarantined logs with reasons."""
    raw_logs = read_table(spark, data_dir, "raw_logs")
    store = Store(spark, store_dir)
    with store.transaction() as transaction:
        # Reprocess quarantined logs to keep their delivery counts up to date.
        logs_to_validate = raw_logs.join(
            transaction.before.read(VALID_LOGS), "seq", "left_anti"
        )
        transaction.add_either(
            logs.inspect_logs(allow_skew_join(logs_to_validate)),
            expr("reason IS NULL"),
            VALID_LOGS,
            QUARANTINED_LOGS,
        )
    return store.read(QUARANTINED_LOGS).select(
        "seq", "chain_id", "reason", "deliveries"
    )


def decode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every token transfer in the logs into sender, receiver and an exact, arbitrary-precision amount."""
    return logs.decoded_transfers(read_table(spark, data_dir, "raw_logs"))


def log_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each contract's logs by shape, to distinguish fungible tokens from NFTs and show what decoding skips."""
    return logs.count_logs_by_shape(
        logs.well_formed_logs(read_table(spark, data_dir, "raw_logs"))
    )


def address_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every token, sender and receiver with its EIP-55 checksum address, the format used in the store."""
    return logs.build_checksum_lookup(
        logs.decode_transfer_logs(read_table(spark, data_dir, "raw_logs"))
    )


def ingest_responses(transaction: Transaction, responses: DataFrame) -> ParsedResponses:
    """Parse responses not yet ingested into the store's typed tables, and quarantine invalid records."""
    existing_responses = transaction.before.read_matching(
        NODE_ANSWERS, responses, ["response_id", "received_at"]
    )
    new_responses = materialize(
        responses.distinct().join(existing_responses, "response_id", "left_anti"),
        HEX_CODEC,
    )
    if new_responses.isEmpty():
        entries = with_topic0(rpc.parse_log_entries(new_responses)).limit(0)
        return ParsedResponses(
            rpc.call_outcomes(new_responses).limit(0),
            rpc.parse_headers(new_responses).limit(0),
            entries,
            entries,
        )
    outcomes, headers, entries = run_concurrently(
        new_responses.sparkSession,
        lambda: transaction.add(NODE_ANSWERS, rpc.call_outcomes(new_responses)),
        lambda: materialize(
            rpc.parse_headers(new_responses, is_distinct=True), HEX_CODEC
        ),
        lambda: materialize(
            with_topic0(rpc.parse_log_entries(new_responses, is_distinct=True)),
            HEX_CODEC,
        ),
    )

    def prepare_write(
        table: Table, df: DataFrame, condition: str
    ) -> tuple[Table, DataFrame]:
        return table, df.filter(condition).select(
            *transaction.before.read(table).columns
        )

    writes = (
        prepare_write(NODE_HEADERS, headers, "reason IS NULL"),
        prepare_write(NODE_LOGS, entries, "reason IS NULL"),
        prepare_write(
            QUARANTINED_RESPONSES,
            union_by_name(headers, entries),
            f"reason IS NOT NULL AND {rpc.IS_LOG_ENTRY}",
        ),
    )
    valid_headers, valid_logs, _ = transaction.add_all(dict(writes))
    return ParsedResponses(outcomes, valid_headers, valid_logs, entries)


def quarantine_malformed_logs(transaction: Transaction, raw_logs: DataFrame) -> None:
    """Quarantine malformed logs, skipping any that are already quarantined."""
    malformed = raw_logs.filter(logs.malformed_reason().isNotNull()).drop("topic0")
    if transaction.before.has_rows(QUARANTINED_LOGS):
        malformed = materialize(malformed)
        already_quarantined = transaction.before.read_matching(
            QUARANTINED_LOGS, malformed, ["seq", "received_at"]
        )
        malformed = malformed.join(already_quarantined, "seq", "left_anti")
    transaction.add(QUARANTINED_LOGS, logs.inspect_logs(malformed))


def _land_responses(
    store: Store, data_dir: str, parse: Callable[[DataFrame], DataFrame], table: Table
) -> DataFrame:
    """Parse and save the responses not yet ingested or quarantined, and return the full table."""
    responses = read_table(store.spark, data_dir, "rpc_responses")
    with store.transaction() as transaction:
        ingested_ids, quarantined_ids = (
            transaction.before.read(t).select("response_id")
            for t in (table, QUARANTINED_RESPONSES)
        )
        parsed = parse(
            allow_skew_join(
                responses.join(
                    ingested_ids.union(quarantined_ids), "response_id", "left_anti"
                )
            )
        )
        transaction.add_either(
            parsed, expr("reason IS NULL"), table, QUARANTINED_RESPONSES
        )
    return store.read(table)
