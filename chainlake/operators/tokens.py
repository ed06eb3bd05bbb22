"""Token accounting over the transfer table, with exact arithmetic for amounts of any size.

Sums use map-side partial aggregation, so even the hottest token or wallet shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, struct

from chainlake.functions import amounts
from chainlake.functions.hexes import ZERO_ADDRESS
from chainlake.operators.reads import canonical_by_height
from chainlake.operators.settings import get_watched_addresses
from chainlake.primitives.keyed import allow_skew_join
from chainlake.primitives.running import (
    RunningAggregate,
    find_hot_keys,
    with_running,
    with_running_by_range,
)
from chainlake.sources.schemas import TRANSFER_ADDRESSES, TRANSFER_HEIGHT_KEY

IS_NONZERO_ACCOUNT = f"account != '{ZERO_ADDRESS}'"

_HOLDING_KEY = ["chain_id", "token_address", "account"]


def with_lower_addresses(transfers: DataFrame) -> DataFrame:
    return transfers.withColumns({name: lower(name) for name in TRANSFER_ADDRESSES})


def canonical_transfers(transfers: DataFrame) -> DataFrame:
    """Return canonical transfers with lowercase addresses."""
    return with_lower_addresses(transfers.filter("is_canonical"))


def with_amount(transfers: DataFrame) -> DataFrame:
    """Keep transfers with a known token and a value of at most 78 digits, lowercase addresses and add `amount`."""
    valid_transfers = transfers.filter("token_address != ''").filter(
        amounts.is_valid_amount("value")
    )
    return with_lower_addresses(valid_transfers).withColumn(
        "amount", amounts.parse("value")
    )


def canonical_payments(transfers: DataFrame) -> DataFrame:
    """Return the transfers used for accounting: canonical transfers with a valid amount."""
    return with_amount(transfers.filter("is_canonical"))


def with_day(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the UTC `day` of each transfer's canonical block. Transfers without a canonical block are dropped."""
    with_block_time = transfers.join(
        canonical_by_height(blocks, "block_time"), TRANSFER_HEIGHT_KEY
    )
    return with_block_time.withColumn("day", expr("date(block_time)"))


def transfer_history(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each token's canonical transfers with their 1-based `position` in chain order, time and finality."""
    partition_cols = ["token_address", "chain_id"]
    order_cols = ["block_number", "log_index", "tx_hash"]
    canonical = (
        canonical_transfers(transfers)
        .filter("token_address != ''")
        .drop("is_canonical", "reorg_detected_at")
    )
    block_info = (
        blocks.filter("is_canonical")
        .groupBy(col("number").alias("block_number"), "chain_id")
        .agg(
            expr("max_by(block_time, id) AS block_time"),
            expr("bool_or(status = 'FINALIZED') AS is_final"),
        )
    )
    numbered = with_running_by_range(
        canonical,
        partition_cols,
        order_cols,
        find_hot_keys(canonical, partition_cols),
        position=RunningAggregate("sum", "1"),
    )
    return numbered.join(
        allow_skew_join(block_info), TRANSFER_HEIGHT_KEY, "left"
    ).fillna({"is_final": False})


def explode_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a debit and a credit leg, one per `account`. `is_credit` is true for the receiver."""
    legs = transfers.selectExpr("*", "explode(array(false, true)) AS is_credit")
    return legs.selectExpr("*", "IF(is_credit, to_address, from_address) AS account")


def _signed_legs(transfers: DataFrame) -> DataFrame:
    return explode_legs(canonical_payments(transfers)).withColumn(
        "amount", amounts.apply_sign("amount", "is_credit")
    )


def _format_amounts(rows: DataFrame, *names: str) -> DataFrame:
    return rows.withColumns({name: amounts.to_decimal_string(name) for name in names})


def balances(transfers: DataFrame) -> DataFrame:
    """Compute the total received, total sent and balance per chain, token and account."""
    totals = (
        explode_legs(canonical_payments(transfers))
        .filter(IS_NONZERO_ACCOUNT)
        .groupBy(*_HOLDING_KEY)
        .agg(
            amounts.total("amount", "is_credit").alias("received"),
            amounts.total("amount", "NOT is_credit").alias("sent"),
        )
        .withColumn("balance", amounts.subtract("received", "sent"))
    )
    return _format_amounts(totals, "received", "sent", "balance")


def balance_history(transfers: DataFrame) -> DataFrame:
    """Compute each account's `net_change` and running `balance` at every block where it sends or receives a token."""
    changes = (
        _signed_legs(transfers)
        .filter(IS_NONZERO_ACCOUNT)
        .groupBy(*_HOLDING_KEY, "block_number")
        .agg(amounts.total("amount").alias("net_change"))
    )
    running_sums = {
        limb: RunningAggregate("sum", f"net_change.{limb}") for limb in amounts.LIMBS
    }
    hot_keys = find_hot_keys(explode_legs(canonical_transfers(transfers)), _HOLDING_KEY)
    history = with_running(
        changes, _HOLDING_KEY[::-1], ["block_number"], hot_keys=hot_keys, **running_sums
    )
    return _format_amounts(
        history.select(*changes.columns, struct(*amounts.LIMBS).alias("balance")),
        "net_change",
        "balance",
    )


def daily_volume(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute volume, largest value and transfer, sender and receiver counts per token and day across chains."""
    group_cols = ["token_address", "day"]
    payments = with_day(canonical_payments(transfers), blocks)
    volumes = payments.groupBy(*group_cols).agg(
        expr("count(*) AS transfer_count"),
        amounts.total("amount").alias("volume"),
        expr("max(amount) AS largest_value"),
    )
    account_counts = (
        explode_legs(payments)
        .select(*group_cols, "is_credit", "account")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            expr("count_if(NOT is_credit) AS sender_count"),
            expr("count_if(is_credit) AS receiver_count"),
        )
    )
    return _format_amounts(volumes, "volume", "largest_value").join(
        account_counts, group_cols
    )


def supply_changes(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute minted and burned amounts and the cumulative supply change per token and day across chains."""
    is_mint = f"from_address = '{ZERO_ADDRESS}'"
    is_burn = f"to_address = '{ZERO_ADDRESS}'"
    # Each window partition has one row per day, so hot tokens do not cause skew.
    running_sums = (
        expr(
            f"sum(net.{limb}) OVER (PARTITION BY token_address ORDER BY day) AS {limb}"
        )
        for limb in amounts.LIMBS
    )
    daily_changes = (
        with_day(
            canonical_payments(transfers).filter(f"{is_mint} OR {is_burn}"), blocks
        )
        .groupBy("token_address", "day")
        .agg(
            amounts.total("amount", is_mint).alias("minted"),
            amounts.total("amount", is_burn).alias("burned"),
        )
        .withColumn("net", amounts.subtract("minted", "burned"))
        .withColumn("supply_change", struct(*running_sums))
    )
    return _format_amounts(
        daily_changes.drop("net"), "minted", "burned", "supply_change"
    )


def top_holders(transfers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` holders of each token across chains, with their share of all positive balances.

    Spark also applies the rank limit before the shuffle, so no single task sorts all holders of a token.
    """
    holders = (
        _signed_legs(transfers)
        .filter(IS_NONZERO_ACCOUNT)
        .groupBy("token_address", "account")
        .agg(amounts.total("amount").alias("balance"))
        .withColumn("balance", amounts.normalize("balance"))
        .filter(col("balance") > amounts.zero())
    )
    totals = holders.groupBy("token_address").agg(
        amounts.total("balance").alias("held"), expr("count(*) AS holder_count")
    )
    rank = expr(
        "row_number() OVER (PARTITION BY token_address ORDER BY balance DESC, account)"
    )
    return (
        holders.withColumn("holder_rank", rank)
        .filter(f"holder_rank <= {count}")
        .join(totals, "token_address")
        .select(
            "token_address",
            "holder_rank",
            "account",
            amounts.to_decimal_string("balance").alias("balance"),
            (amounts.to_double("balance") / amounts.to_double("held")).alias("share"),
            "holder_count",
        )
    )


def net_flows(transfers: DataFrame) -> DataFrame:
    """Compute the net flow per transaction, token and account. Intermediaries that net to zero are dropped."""
    return (
        _signed_legs(transfers)
        .groupBy("chain_id", "tx_hash", "token_address", "account")
        .agg(
            amounts.total("amount").alias("net_value"),
            expr("min(log_index) AS first_log_index"),
        )
        .transform(_format_amounts, "net_value")
        .filter("net_value != '0'")
    )


def deposit_credits(
    transfers: DataFrame, blocks: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """Aggregate incoming transfers per deposit address and token, split into finalized and pending."""
    finalized_heights = (
        blocks.filter("is_canonical AND status = 'FINALIZED'")
        .selectExpr("number AS block_number", "chain_id", "true AS is_final")
        .distinct()
    )
    return (
        canonical_payments(transfers)
        .join(
            get_watched_addresses(watch_list, "deposit", "to_address"),
            "to_address",
            "left_semi",
        )
        .join(allow_skew_join(finalized_heights), TRANSFER_HEIGHT_KEY, "left")
        .groupBy(
            "chain_id", col("to_address").alias("deposit_address"), "token_address"
        )
        .agg(
            expr("count(is_final) AS final_count"),
            amounts.total("amount", "is_final").alias("final_value"),
            expr("count_if(is_final IS NULL) AS pending_count"),
            amounts.total("amount", "is_final IS NULL").alias("pending_value"),
        )
        .transform(_format_amounts, "final_value", "pending_value")
    )


def account_usage(transfers: DataFrame) -> DataFrame:
    """Count sent transfers, received transfers and distinct known tokens per account across chains."""
    return (
        explode_legs(canonical_transfers(transfers))
        .groupBy("account")
        .agg(
            expr("count_if(NOT is_credit) AS sent_count"),
            expr("count_if(is_credit) AS received_count"),
            expr("count(DISTINCT nullif(token_address, '')) AS token_count"),
        )
    )


def account_activity(transfers: DataFrame) -> DataFrame:
    """Extend `account_usage` with each account's chain count, counterparty count and most frequent counterparty."""
    legs = explode_legs(canonical_transfers(transfers))
    chain_counts = legs.groupBy("account").agg(
        expr("count(DISTINCT chain_id) AS chain_count")
    )
    counterparty_stats = (
        legs.filter("from_address != to_address")
        .groupBy("account", expr("IF(is_credit, from_address, to_address) AS partner"))
        .count()
        .groupBy("account")
        .agg(
            expr("count(*) AS counterparty_count"),
            expr("min(struct(-count, partner)).partner AS top_counterparty"),
        )
    )
    return (
        account_usage(transfers)
        .join(chain_counts, "account")
        .join(counterparty_stats, "account", "left")
        .selectExpr(
            "account",
            "sent_count",
            "received_count",
            "chain_count",
            "token_count",
            "coalesce(counterparty_count, 0) AS counterparty_count",
            "top_counterparty",
        )
    )
