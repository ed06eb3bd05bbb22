"""FIFO lot matching: allocate payments to receipts without iterating over each account's payments.

Each receipt occupies an interval of the account's cumulative received amount. Payments consume that range from the
start, excluding any shortfall. The cumulative shortfall equals the running maximum overdraft (total paid minus total
received, floored at zero). Running totals therefore give every receipt and payment an interval, and each overlap
between a receipt interval and a payment interval is a lot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from chainlake.functions import amounts
from chainlake.operators.tokens import (
    IS_NONZERO_ACCOUNT,
    explode_legs,
    canonical_payments,
)
from chainlake.primitives.keyed import union_by_name
from chainlake.primitives.running import (
    RunningAggregate,
    find_hot_keys,
    with_running_by_range,
)
from chainlake.sources.scratch import materialize

_HOLDING_KEY = ["account", "token_address", "chain_id"]
_CHAIN_ORDER = ["block_number", "log_index", "tx_hash"]


def match_fifo_lots(transfers: DataFrame) -> DataFrame:
    """Return the `amount` each `payment` consumed from each `receipt`, with the holding period in blocks.

    The uncovered part of a payment has receipt '', and the unspent part of a receipt has payment ''.
    """
    payments = canonical_payments(transfers).filter(
        "from_address != to_address AND ltrim('0', value) != ''"
    )
    entries = (
        explode_legs(payments)
        .filter(IS_NONZERO_ACCOUNT)
        .select(*_HOLDING_KEY, *_CHAIN_ORDER, "is_credit", "amount")
    )
    hot_keys = find_hot_keys(entries, _HOLDING_KEY)
    intervals = materialize(_with_cumulative_intervals(entries, hot_keys))
    uncovered = intervals.selectExpr(
        *_HOLDING_KEY, "'' AS receipt", "name AS payment", "uncovered AS amount"
    )
    lots = union_by_name(
        _match_overlapping_intervals(intervals, hot_keys), uncovered
    ).filter(col("amount") > amounts.zero())
    amount = amounts.to_decimal_string("amount").alias("amount")
    return lots.select(
        "chain_id",
        "token_address",
        "account",
        "receipt",
        "payment",
        amount,
        "held_blocks",
    )


def _with_cumulative_intervals(entries: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Compute each entry's cumulative amount interval [`start`, `end`) and its `uncovered` amount."""
    sides = {"received": "is_credit", "paid": "NOT is_credit"}
    running_sums = {
        f"{side}_{limb}": RunningAggregate("sum", f"IF({condition}, amount.{limb}, 0)")
        for side, condition in sides.items()
        for limb in amounts.LIMBS
    }
    totals = (
        struct(*(col(f"{side}_{limb}").alias(limb) for limb in amounts.LIMBS)).alias(
            side
        )
        for side in sides
    )
    with_totals = with_running_by_range(
        entries, _HOLDING_KEY, _CHAIN_ORDER, hot_keys, **running_sums
    ).select(*entries.columns, *totals)
    with_overdraft = materialize(
        _with_difference(with_totals, "overdraft", "paid", "received")
    )

    max_overdraft = RunningAggregate("max", "overdraft", include_current=False)
    df = with_running_by_range(
        with_overdraft, _HOLDING_KEY, _CHAIN_ORDER, hot_keys, short_before=max_overdraft
    )
    df = df.withColumn("short_before", greatest("short_before", amounts.zero()))
    df = df.withColumn("short", greatest("short_before", "overdraft"))
    df = df.withColumns(
        {
            "total": _when_credit("received", "paid"),
            "lost_before": _when_credit(amounts.zero(), "short_before"),
            "lost": _when_credit(amounts.zero(), "short"),
        }
    ).withColumn("total_before", amounts.subtract("total", "amount"))
    df = _with_difference(df, "start", "total_before", "lost_before")
    df = _with_difference(df, "end", "total", "lost")
    df = _with_difference(df, "uncovered", "short", "short_before")
    name_expr = "concat(tx_hash, '-', log_index) AS name"
    return df.selectExpr(
        *_HOLDING_KEY,
        "is_credit",
        name_expr,
        "block_number",
        "start",
        "end",
        "uncovered",
    )


def _match_overlapping_intervals(
    intervals: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Find overlaps by matching each interval to the latest preceding interval of the opposite side.

    A synthetic final payment named '' consumes the unspent balance.
    """
    unspent = intervals.groupBy(*_HOLDING_KEY).agg(
        F.max(_when_credit(amounts.zero(), "end")).alias("start"),
        F.max(_when_credit("end", amounts.zero())).alias("end"),
    )
    all_intervals = union_by_name(
        intervals.drop("uncovered"),
        unspent.selectExpr("*", "false AS is_credit", "'' AS name"),
    )
    paired = with_running_by_range(
        all_intervals.filter("start < end"),
        _HOLDING_KEY,
        ["start", "is_credit"],
        hot_keys,
        credit=RunningAggregate(
            "last", "IF(is_credit, struct(name, block_number, end), NULL)"
        ),
        debit=RunningAggregate(
            "last", "IF(is_credit, NULL, struct(name, block_number, end))"
        ),
    )
    overlaps = paired.filter("credit.end > start AND debit.end > start").selectExpr(
        *_HOLDING_KEY,
        "credit.name AS receipt",
        "debit.name AS payment",
        "try_subtract(debit.block_number, credit.block_number) AS held_blocks",
        "start",
        "least(credit.end, debit.end) AS end",
    )
    return _with_difference(overlaps, "amount", "end", "start").drop("start", "end")


def _when_credit(credit_value: Column | str, debit_value: Column | str) -> Column:
    credit_value, debit_value = (
        col(value) if isinstance(value, str) else value
        for value in (credit_value, debit_value)
    )
    return when(col("is_credit"), credit_value).otherwise(debit_value)


def _with_difference(
    df: DataFrame, output_col: str, left: str, right: str
) -> DataFrame:
    return df.withColumn(output_col, amounts.subtract(left, right)).withColumn(
        output_col, amounts.normalize(output_col)
    )
