"""Validate and decode event logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lower,
    when,
)

from chainlake.functions import hexes
from chainlake.functions.checksum import checksummed
from chainlake.primitives.keyed import first_by
from chainlake.sources.schemas import TRANSFER_ADDRESSES

# Keccak-256 of "Transfer(address,address,uint256)". ERC-721 (NFT) transfers share it, but have a fourth topic.
TRANSFER_SIGNATURE = (
    "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
)

LOG_KEY = ["block_hash", "log_index", "chain_id"]


def malformed_reason() -> Column:
    """Return the reason a raw log is malformed, or null if it is well-formed."""
    return (
        when(
            expr("block_number IS NULL OR block_hash IS NULL OR log_index IS NULL"),
            "pending",
        )
        .when(
            expr(
                "tx_hash IS NULL OR address IS NULL OR topics IS NULL OR data IS NULL"
            ),
            "missing_field",
        )
        .when(~(hexes.is_word("block_hash") & hexes.is_word("tx_hash")), "bad_hash")
        .when(~hexes.is_address("address"), "bad_address")
        .when(~hexes.is_word_array("topics"), "bad_topic")
        .when(~hexes.is_data("data"), "bad_data")
    )


def inspect_logs(raw_logs: DataFrame) -> DataFrame:
    """Deduplicate raw logs, adding a `deliveries` count and a `reason` for malformed logs."""
    deduplicated = raw_logs.groupBy(*raw_logs.columns).agg(
        count("*").alias("deliveries")
    )
    return deduplicated.withColumn("reason", malformed_reason())


def log_completeness(raw_logs: DataFrame) -> DataFrame:
    """Compute `has_all_logs` per block (`number`, `hash`): each index from 0 to the maximum has a well-formed log."""
    valid_count = count_distinct(
        when(malformed_reason().isNull() & (col("log_index") >= 0), col("log_index"))
    )
    has_all_logs = ((valid_count > 0) & (valid_count - 1 == F.max("log_index"))).alias(
        "has_all_logs"
    )
    block_key = (
        col("block_number").alias("number"),
        "chain_id",
        col("block_hash").alias("hash"),
    )
    return raw_logs.groupBy(*block_key).agg(has_all_logs)


def well_formed_logs(raw_logs: DataFrame) -> DataFrame:
    """Return well-formed logs of all event types with hex fields lowercased, keeping duplicate deliveries."""
    return raw_logs.filter(malformed_reason().isNull()).selectExpr(
        "seq",
        "chain_id",
        "block_number",
        "lower(block_hash) AS block_hash",
        "lower(tx_hash) AS tx_hash",
        "log_index",
        "lower(address) AS address",
        "transform(topics, topic -> lower(topic)) AS topics",
        "lower(data) AS data",
        "received_at",
    )


def filter_by_signature(
    logs: DataFrame, signature: str = TRANSFER_SIGNATURE
) -> DataFrame:
    """Filter logs by event signature. Uses the flat `topic0` column, if present, for Parquet predicate pushdown."""
    first_topic = (
        col("topic0") if "topic0" in logs.columns else expr("lower(get(topics, 0))")
    )
    return logs.filter(first_topic == signature.lower())


def decode_transfer_logs(raw_logs: DataFrame) -> DataFrame:
    """Decode well-formed token transfer logs and lowercase their hex fields, keeping duplicate deliveries.

    Filter `raw_logs` first where possible: Spark does not push predicates down past the value decoding.
    """
    is_transfer = expr("""
        block_number IS NOT NULL AND log_index IS NOT NULL AND array_size(topics) = 3
        AND startswith(get(topics, 0), '0x')""")
    sender = "get(topics, 1)"
    receiver = "get(topics, 2)"
    for word in ("block_hash", "tx_hash", sender, receiver):
        is_transfer &= hexes.is_word(word)
    return (
        filter_by_signature(raw_logs)
        .filter(is_transfer & hexes.is_address("address") & hexes.is_data("data"))
        .select(
            "seq",
            "chain_id",
            lower("tx_hash").alias("tx_hash"),
            "log_index",
            "block_number",
            lower("block_hash").alias("block_hash"),
            lower("address").alias("token_address"),
            hexes.word_to_address(sender).alias("from_address"),
            hexes.word_to_address(receiver).alias("to_address"),
            hexes.data_to_decimal("data").alias("value"),
            "received_at",
        )
    )


def decoded_transfers(raw_logs: DataFrame) -> DataFrame:
    """Return one row per transfer per fetch. `value_decimal` is the value as a decimal, or null beyond 38 digits."""
    transfers = (
        decode_transfer_logs(raw_logs).drop("block_hash", "received_at").distinct()
    )
    return transfers.selectExpr(
        "*",
        "IF(octet_length(value) <= 38, CAST(value AS DECIMAL(38, 0)), NULL) AS value_decimal",
    )


def with_checksummed_addresses(transfers: DataFrame) -> DataFrame:
    """Convert the token, sender and receiver addresses to the mixed-case checksum format used in storage."""
    with_checksums = transfers.withColumn("spelled", checksummed(*TRANSFER_ADDRESSES))
    return with_checksums.selectExpr(
        *(
            f"spelled.{name}" if name in TRANSFER_ADDRESSES else name
            for name in transfers.columns
        )
    )


def build_checksum_lookup(transfers: DataFrame) -> DataFrame:
    """Map each distinct token, sender and receiver address to its checksummed form."""
    addresses = transfers.select(
        explode(array(*TRANSFER_ADDRESSES)).alias("address")
    ).distinct()
    return addresses.withColumn("checksummed", checksummed("address")["address"])


def count_logs_by_shape(logs: DataFrame) -> DataFrame:
    """Count each contract's well-formed logs by signature and topic count, using the first fetch per `LOG_KEY`."""
    shapes = logs.selectExpr(
        *LOG_KEY,
        "seq",
        "address",
        "get(topics, 0) AS signature",
        "size(topics) AS topics",
    )
    is_transfer = f"signature = '{TRANSFER_SIGNATURE}'"
    return (
        first_by(shapes, LOG_KEY, "seq")
        .groupBy("address", "signature")
        .agg(
            expr("count(*) AS logs"),
            expr("count_if(topics = 3) AS three"),
            expr("count_if(topics = 4) AS four"),
        )
        .groupBy("address")
        .agg(
            expr("sum(logs) AS log_count"),
            expr(f"sum(IF({is_transfer}, three, 0)) AS token_transfers"),
            expr(f"sum(IF({is_transfer}, four, 0)) AS collectible_transfers"),
            expr(f"sum(IF({is_transfer}, logs - three - four, 0)) AS odd_transfers"),
            expr(f"sum(IF(NOT {is_transfer}, logs, 0)) AS other_events"),
            expr("sum(IF(signature IS NULL, logs, 0)) AS anonymous_events"),
            expr("count(signature) AS signature_count"),
        )
    )
