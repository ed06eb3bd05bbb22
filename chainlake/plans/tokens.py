"""Token accounting. Amounts use arbitrary precision and are returned as decimal strings."""

from pyspark.sql import DataFrame, SparkSession

from chainlake.operators import lots, tokens
from chainlake.sources.tables import read_table, read_tables


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances per account and token. Balances can be negative because indexing starts mid-chain."""
    return tokens.balances(read_table(spark, data_dir, "stored_transfers"))


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running balance per block, so that it can be queried as of any height."""
    return tokens.balance_history(read_table(spark, data_dir, "stored_transfers"))


def token_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each token's daily transfers, volume and active accounts across all chains."""
    return tokens.daily_volume(
        *read_tables(spark, data_dir, "stored_transfers", "stored_blocks")
    )


def token_supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each token's daily minting and burning, and the change in supply since indexing began."""
    return tokens.supply_changes(
        *read_tables(spark, data_dir, "stored_transfers", "stored_blocks")
    )


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten largest holders of each token and report their holdings."""
    return tokens.top_holders(read_table(spark, data_dir, "stored_transfers"))


def transaction_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net the transfers within each transaction to identify net senders and recipients."""
    return tokens.net_flows(read_table(spark, data_dir, "stored_transfers"))


def deposit_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the amount received by each deposit address into finalized (safe to credit) and pending amounts."""
    return tokens.deposit_credits(
        *read_tables(
            spark, data_dir, "stored_transfers", "stored_blocks", "watched_addresses"
        )
    )


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's activity: sent and received transfer counts, distinct tokens and counterparties."""
    return tokens.account_activity(read_table(spark, data_dir, "stored_transfers"))


def match_holding_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outgoing transfers to received lots in FIFO order, with holding periods and remaining amounts."""
    return lots.match_fifo_lots(read_table(spark, data_dir, "stored_transfers"))
