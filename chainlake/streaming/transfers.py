"""Reorg-aware streaming jobs for the transfer table, live balances and confirmed deposits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by, struct

from chainlake.operators.headers import (
    current_hashes,
    filter_logs_by_blocks,
    with_is_winning,
)
from chainlake.operators.logs import decode_transfer_logs, with_checksummed_addresses
from chainlake.operators.settings import DEFAULT_DEPTH, get_watched_addresses
from chainlake.operators.tokens import IS_NONZERO_ACCOUNT, explode_legs
from chainlake.primitives.keyed import DELETED, diff_rows, exact_sums, first_by
from chainlake.primitives.ranges import point_ranges
from chainlake.sources import layout
from chainlake.sources.schemas import (
    TRANSFER_ADDRESSES,
    TRANSFER_HEIGHT_KEY,
    TRANSFER_KEY,
)
from chainlake.sources.scratch import materialize
from chainlake.sources.store import Store, Table, Transaction
from chainlake.sources.tables import read_table, stream_table
from chainlake.streaming.chain_state import (
    PROCESSED_LOGS,
    ChainUpdate,
    update_chain_tips,
    build_chain_feed,
)
from chainlake.streaming.keyed_state import key_spans
from chainlake.streaming.runner import Polling, follow

LIVE_TRANSFERS = Table(
    "live_transfers",
    """chain_id BIGINT, tx_hash STRING, log_index INT, block_number BIGINT, token_address STRING,
    from_address STRING, to_address STRING, value STRING, is_canonical BOOLEAN""",
    TRANSFER_KEY,
    "block_number",
    ["tx_hash"],
)
# Each account's net change in the height bucket starting at `first_height`. Its balance is the sum of these rows.
# With one row per account, the few hundred accounts in a block would force each batch to rewrite most of the table.
LIVE_BALANCES = Table(
    "live_balances",
    "chain_id BIGINT, token_address STRING, account STRING, first_height BIGINT, balance STRING",
    ["account", "token_address", "chain_id", "first_height"],
    "first_height",
    ["account"],
)
CREDITS = Table(
    "credits",
    """chain_id BIGINT, tx_hash STRING, log_index INT, block_number BIGINT, token_address STRING,
    deposit_address STRING, value STRING""",
    TRANSFER_KEY,
    "block_number",
    ["tx_hash"],
)


def stream_index_transfers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Decode incoming logs, store deduplicated transfers, and update their canonical flags on reorgs."""
    headers, decoded = _read_input_streams(spark, data_dir)
    feed = build_chain_feed(headers, decoded) | {"spans": key_spans(decoded)}
    return follow(
        feed, Store(spark, store_dir), merge_transfers, LIVE_TRANSFERS, polling
    )


def stream_token_balances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Maintain live balances, reversing transfers in replaced blocks and counting re-mined transfers once."""
    feed = build_chain_feed(*_read_input_streams(spark, data_dir))
    bucket_balances = follow(
        feed, Store(spark, store_dir), merge_balances, LIVE_BALANCES, polling
    )
    return exact_sums(
        bucket_balances, ["chain_id", "token_address", "account"], "balance"
    ).filter("balance != '0'")


def stream_confirmed_deposits(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Credit deposits to watched addresses once they are 12 blocks deep, and reverse those undone by a deeper reorg."""
    addresses = get_watched_addresses(
        read_table(spark, data_dir, "watched_addresses"), "deposit", "to_address"
    )
    headers, decoded = _read_input_streams(spark, data_dir)
    deposits = decoded.join(addresses, "to_address", "left_semi")
    feed = build_chain_feed(headers, deposits) | {"spans": key_spans(deposits)}
    return follow(feed, Store(spark, store_dir), merge_deposits, CREDITS, polling)


def merge_transfers(transaction: Transaction, **batch: DataFrame) -> None:
    """Upsert transfers, keeping the first fetched values for each key.

    A transfer is canonical while any of its logs is in a current block.
    """
    update = ChainUpdate.record(transaction, **batch)
    logs = update.logs_of_affected_keys()
    transfers = (
        with_is_winning(logs, current_hashes(update.headers_for(logs)))
        .groupBy(*TRANSFER_KEY)
        .agg(
            min_by(struct("block_number", *TRANSFER_ADDRESSES, "value"), "seq").alias(
                "first_fetch"
            ),
            expr("bool_or(is_winning IS TRUE) AS is_canonical"),
        )
        .select(*TRANSFER_KEY, "first_fetch.*", "is_canonical")
    )
    transaction.add(
        LIVE_TRANSFERS, with_checksummed_addresses(transfers), moved_from=logs
    )


def merge_balances(transaction: Transaction, **batch: DataFrame) -> None:
    """Update balances by reversing the previous postings and applying the current ones at each affected height."""
    update = ChainUpdate.record(transaction, **batch)
    heights = update.fetched_heights.unionByName(
        update.new_logs.select(*TRANSFER_HEIGHT_KEY)
    )
    old_logs = update.before.read_matching(PROCESSED_LOGS, heights, TRANSFER_HEIGHT_KEY)
    reversals = _postings(
        old_logs, current_hashes(update.old_headers_at(heights)), reverse=True
    )
    current_postings = _postings(
        old_logs.unionByName(update.new_logs),
        current_hashes(update.headers_for(heights)),
    )
    postings = current_postings.unionByName(reversals)
    if update.before.has_rows(LIVE_BALANCES):
        postings = materialize(postings)
    old_balances = update.before.read_matching(
        LIVE_BALANCES, postings, LIVE_BALANCES.key
    )
    balances = exact_sums(
        postings.unionByName(old_balances), LIVE_BALANCES.key, "balance"
    )
    transaction.add(LIVE_BALANCES, balances.withColumn(DELETED, expr("balance = '0'")))


def merge_deposits(
    transaction: Transaction, depth: int = DEFAULT_DEPTH, **batch: DataFrame
) -> None:
    """Re-evaluate deposits that are new, are at a height with a new header, or just reached the confirmation depth."""
    update = ChainUpdate.record(transaction, **batch)
    tips = update_chain_tips(transaction, update.new_headers)
    newly_confirmed_ranges = tips.selectExpr(
        "chain_id", f"previous_tip - {depth} + 1 AS low", f"tip - {depth} AS high"
    )
    logs = update.logs_of_affected_keys(
        update.before.read_ranges(PROCESSED_LOGS, newly_confirmed_ranges)
    )
    confirmed = (
        filter_logs_by_blocks(logs, current_hashes(update.headers_for(logs)))
        .join(tips, "chain_id")
        .filter(f"block_number <= tip - {depth}")
        .selectExpr(
            *TRANSFER_KEY,
            "block_number",
            "token_address",
            "to_address AS deposit_address",
            "value",
            "seq",
        )
    )
    old_credits = update.before.read_matching(
        CREDITS, logs, TRANSFER_KEY, within=point_ranges(logs, "block_number")
    )
    new_credits = first_by(confirmed, TRANSFER_KEY, "seq").drop("seq")
    transaction.add(
        CREDITS, diff_rows(old_credits, new_credits, TRANSFER_KEY), moved_from=logs
    )


def _read_input_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "raw_blocks"), decode_transfer_logs(
        stream_table(spark, data_dir, "raw_logs")
    )


def _postings(
    logs: DataFrame, current_blocks: DataFrame, reverse: bool = False
) -> DataFrame:
    """Return signed balance changes for the logs in current blocks, deduplicated by chain, height and log index."""
    log_key = ["block_number", "log_index", "chain_id"]
    deduplicated = first_by(
        filter_logs_by_blocks(logs, current_blocks).select(
            *log_key, *TRANSFER_ADDRESSES, "value", "seq"
        ),
        log_key,
        "seq",
    )
    signed_value_expr = (
        f"IF(is_credit = {reverse}, concat('-', value), value) AS balance"
    )
    first_height = expr(f"block_number - block_number % {layout.HEIGHTS_PER_BUCKET}")
    postings = (
        explode_legs(deduplicated)
        .filter(IS_NONZERO_ACCOUNT)
        .withColumn("first_height", first_height)
    )
    return postings.selectExpr(*LIVE_BALANCES.key, signed_value_expr)
