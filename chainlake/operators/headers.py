"""Views of the header feed, which redelivers a height after each fork."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower

from chainlake.primitives.keyed import allow_skew_join
from chainlake.primitives.running import RunningAggregate, with_running
from chainlake.sources.schemas import BLOCK_KEY, HEIGHT_KEY, TRANSFER_HEIGHT_KEY


def lowercase_hashes(headers: DataFrame) -> DataFrame:
    return headers.withColumns(
        {"hash": lower("hash"), "parent_hash": lower("parent_hash")}
    )


def deduplicate_fetches(headers: DataFrame) -> DataFrame:
    """Return the distinct header fetches, with lowercase hashes."""
    return lowercase_hashes(headers).select("seq", *BLOCK_KEY, "parent_hash").distinct()


def chain_tips(headers: DataFrame) -> DataFrame:
    """Return each chain's maximum height as `tip`."""
    return headers.groupBy("chain_id").agg(F.max("number").alias("tip"))


def current_headers(headers: DataFrame) -> DataFrame:
    """Return the node's current state: the latest fetched header at each height, with lowercase hashes."""
    latest_columns = (
        expr(f"max_by({name}, seq) AS {name}")
        for name in ("hash", "parent_hash", "unix_time")
    )
    return lowercase_hashes(
        headers.groupBy(*HEIGHT_KEY).agg(F.max("seq").alias("seq"), *latest_columns)
    )


def current_hashes(headers: DataFrame) -> DataFrame:
    """Return only the hashes of `current_headers`, prepared for skewed joins with logs."""
    return allow_skew_join(
        headers.groupBy(*HEIGHT_KEY).agg(expr("lower(max_by(hash, seq)) AS hash"))
    )


def filter_logs_by_blocks(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the logs that belong to `blocks`. Joining on the hash excludes competing blocks at the same height."""
    block_keys = blocks.selectExpr(
        "number AS block_number", "chain_id", "hash AS block_hash"
    )
    return logs.join(block_keys, [*TRANSFER_HEIGHT_KEY, "block_hash"], "left_semi")


def filter_raw_logs_by_blocks(raw_logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Apply `filter_logs_by_blocks` to raw logs, so that logs of other blocks are never validated or decoded."""
    # Preserve the case of the prefix, because "0X" makes a log malformed.
    normalized_hash = "concat(left(block_hash, 2), lower(substr(block_hash, 3)))"
    return filter_logs_by_blocks(
        raw_logs.withColumn("block_hash", expr(normalized_hash)), blocks
    ).select(*raw_logs.columns)


def with_is_winning(logs: DataFrame, current_blocks: DataFrame) -> DataFrame:
    """Add `is_winning`: whether a log's block is the current one at its height, or null if the height has no header."""
    hashes = current_blocks.selectExpr(
        "number AS block_number", "chain_id", "hash AS current_hash"
    )
    joined = allow_skew_join(logs.join(hashes, TRANSFER_HEIGHT_KEY, "left"))
    return joined.selectExpr(*logs.columns, "block_hash = current_hash AS is_winning")


def distinct_blocks(headers: DataFrame) -> DataFrame:
    """Deduplicate headers by chain, number and hash, keeping the first fetch and the first and last seen times."""
    return (
        lowercase_hashes(headers)
        .groupBy(*BLOCK_KEY)
        .agg(
            *(
                expr(f"min_by({name}, seq) AS {name}")
                for name in ("parent_hash", "unix_time", "received_at")
            ),
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
            expr("min(received_at) AS first_seen"),
            expr("max(received_at) AS last_seen"),
        )
    )


def competing_blocks(headers: DataFrame) -> DataFrame:
    """Return `distinct_blocks`, flagging the latest (`is_current`) and earliest (`is_first`) fetched at each height."""
    seq_ranges = headers.groupBy(*HEIGHT_KEY).agg(
        expr("min(seq) AS opening_seq"), expr("max(seq) AS closing_seq")
    )
    return (
        distinct_blocks(headers)
        .join(seq_ranges, HEIGHT_KEY)
        .selectExpr(
            "*",
            "last_seq = closing_seq AS is_current",
            "first_seq = opening_seq AS is_first",
        )
        .drop("opening_seq", "closing_seq")
    )


def with_previous_fetch(fetches: DataFrame, hot_heights: DataFrame) -> DataFrame:
    """Add `previous_hash` and `previous_seq` to `deduplicate_fetches` rows, from any prior fetch at the same height."""
    return with_running(
        fetches,
        HEIGHT_KEY,
        ["seq"],
        hot_keys=hot_heights,
        previous_hash=RunningAggregate("last", "hash", include_current=False),
        previous_seq=RunningAggregate("max", "seq", include_current=False),
    )
