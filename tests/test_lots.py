"""Tests that lot matching by running totals agrees with a queue-based FIFO reference implementation."""

import random
import re
from collections import defaultdict, deque

from chainlake.plans.tokens import match_holding_lots
from tests.dirty_data import stored_transfer
from tests.models import ZERO
from tests.support import Dataset, assert_rows_equal


def reference_fifo_lots(transfers: list[dict]) -> list[dict]:
    queues, lots = defaultdict(deque), []
    for row in sorted(
        transfers,
        key=lambda row: (row["block_number"], row["log_index"], row["tx_hash"]),
    ):
        token, sender, receiver = (
            row[f"{role}_address"].lower() for role in ("token", "from", "to")
        )
        if not (
            row["is_canonical"]
            and token
            and re.fullmatch("[0-9]{1,78}", row["value"])
            and sender != receiver
        ):
            continue
        transfer_id = f"{row['tx_hash']}-{row['log_index']}"
        amount_due = int(row["value"])
        height = row["block_number"]
        queues[row["chain_id"], token, receiver].append(
            [transfer_id, amount_due, height]
        )
        queue = queues[holding := (row["chain_id"], token, sender)]
        while amount_due and queue:
            receipt, balance, received_height = queue.popleft()
            lots.append(
                (
                    *holding,
                    receipt,
                    transfer_id,
                    min(amount_due, balance),
                    height - received_height,
                )
            )
            queue.extendleft(
                [[receipt, balance - amount_due, received_height]]
                * (balance > amount_due)
            )
            amount_due = max(amount_due - balance, 0)
        lots.append((*holding, "", transfer_id, amount_due, None))
    lots += [
        (*holding, receipt, "", balance, None)
        for holding, queue in queues.items()
        for receipt, balance, _ in queue
    ]
    columns = (
        "chain_id token_address account receipt payment amount held_blocks".split()
    )
    rows = (dict(zip(columns, lot)) for lot in lots)
    return [
        row | {"amount": str(row["amount"])}
        for row in rows
        if row["amount"] and row["account"] != ZERO
    ]


def test_lots_match_fifo_reference(spark, dataset):
    assert_rows_equal(
        match_holding_lots(spark, dataset.path),
        reference_fifo_lots(dataset.rows("stored_transfers")),
    )


def test_lots_with_skewed_accounts_ties_overdrafts_and_arithmetic_carries(
    spark, tmp_path, small_tasks
):
    rng = random.Random(0)
    values = [0, 1, 1, 2, 3, "007", 10**26 - 1, 10**26, 10**52 + 1, 10**78 - 1, 10**78]
    transfers = [
        stored_transfer(
            tx,
            *rng.choices("abc", k=2),
            rng.choice(values[: 5 + 6 * (tx % 2)]),
            tx % 2,
            tx % 3,
        )
        for tx in range(600)
    ]
    data = Dataset.create(tmp_path, stored_transfers=transfers)
    assert_rows_equal(
        match_holding_lots(spark, data.path), reference_fifo_lots(transfers)
    )
