"""Tests for read, balance, audit and metrics jobs against hand-computed results on a small dataset."""

from datetime import timedelta

import pytest

from chainlake.functions.hexes import ZERO_ADDRESS
from chainlake.jobs import find_jobs
from tests.dirty_data import START, address, stored_block, stored_transfer, word
from tests.support import Dataset, run_selected

JOBS = find_jobs()
ANN, BOB = address("ann"), address("bob")


def at(seconds: int):
    return START + timedelta(seconds=seconds)


def numbered(id_column: str, *rows: dict) -> list[dict]:
    return [
        {id_column: row_id, "chain_id": 1} | row for row_id, row in enumerate(rows, 1)
    ]


# Heights 1, 2, 3 and 6, with a gap at 4-5. A reorg replaced block 12 with block 13 at height 2.
BLOCKS = [
    stored_block(11, 1) | {"status": "FINALIZED"},
    stored_block(12, 2, "b", "a")
    | {"is_canonical": False, "processed_at": at(10), "reorg_detected_at": at(20)},
    stored_block(13, 2) | {"processed_at": at(30)},
    stored_block(14, 3) | {"processed_at": None},
    stored_block(15, 6) | {"processed_at": at(40)},
]
# 10^40 is minted to Ann, who sends Bob 7, and Bob burns 2. The transfer of 100 is non-canonical,
# and the transfer of 1 has no matching block.
TRANSFERS = [
    stored_transfer("first", 0, "ann", 10**40) | {"from_address": ZERO_ADDRESS},
    stored_transfer("first", "ann", "bob", 7) | {"log_index": 5},
    stored_transfer("lost", "ann", "bob", 100, block_number=2)
    | {"is_canonical": False},
    stored_transfer("burn", "bob", 0, 2, block_number=2) | {"to_address": ZERO_ADDRESS},
    stored_transfer("orphan", "ann", "bob", 1, block_number=4),
]
REQUESTS = numbered(
    "request_id",
    {"op": "block_by_id", "block_id": 12},
    {"op": "block_by_id", "block_id": 12, "chain_id": 2},
    {"op": "block_by_hash", "hash": word(2, "b")},
    {"op": "block_by_hash", "hash": word(2, "b").upper()},
    {"op": "block_by_number", "number": 2},
    {"op": "block_by_number", "number": 4},
    {"op": "list_blocks", "page_offset": 1, "page_limit": 2},
    {"op": "list_blocks", "page_offset": 4, "page_limit": 2},
    {"op": "transfer_by_key", "hash": word("tx", "lost"), "log_index": 0},
    {"op": "transfer_by_key", "hash": word("tx", "lost"), "log_index": 1},
    {
        "op": "list_transfers",
        "hash": word("tx", "first"),
        "page_offset": 1,
        "page_limit": 9,
    },
)
# With a safe depth of 1, a lag above 2 triggers an alert. The tip does not advance on the third poll.
POLLS = numbered(
    "poll_id",
    *(
        {"run_id": 9, "poller": "finalizer", "polled_at": at(seconds), "tip": tip}
        for seconds, tip in ((15, 4), (20, 5), (30, 5), (39, 6), (40, 8))
    ),
)
# Run IDs are not chronological: run 3 started after run 9.
EVENTS = numbered(
    "event_id",
    {
        "run_id": 9,
        "event_time": at(0),
        "kind": "processed",
        "height": 1,
        "duration_s": 0.5,
    },
    {
        "run_id": 3,
        "event_time": at(100),
        "kind": "processed",
        "height": 6,
        "duration_s": 7.0,
    },
)

# Job name -> (filter condition, selected columns, expected rows).
EXAMPLES = {
    "blocks_by_id_or_hash": (
        "true",
        "request_id, id",
        {(1, 12), (2, None), (3, 12), (4, None)},
    ),
    "blocks_by_number": (
        "true",
        "request_id, found, id",
        {(5, True, 13), (6, False, None)},
    ),
    "block_pages": ("true", "request_id, position, id", {(7, 1, 14), (7, 2, 13)}),
    "transfers_by_key": (
        "true",
        "request_id, found, value",
        {(9, True, "100"), (10, False, None)},
    ),
    "transfer_pages_by_tx": ("true", "request_id, position, log_index", {(11, 1, 5)}),
    "final_transfers": (
        "true",
        "log_index, block_hash",
        {(0, word(1, "a")), (5, word(1, "a"))},
    ),
    "token_balances": (
        "true",
        "account, balance",
        {(ANN, str(10**40 - 8)), (BOB, "6")},
    ),
    "deposit_credits": (
        "true",
        "deposit_address, final_value, pending_value",
        {(BOB, "7", "1")},
    ),
    "audit_height_gaps": ("true", "gap_start, gap_end, missing_count", {(4, 5, 2)}),
    "audit_orphan_transfers": ("true", "block_number, reason", {(4, "no_block")}),
    "redo_list": ("true", "id, skipped_by_restart", {(14, True)}),
    "finality_advances": (
        "true",
        "poll_id, advanced_by",
        {(1, 3), (2, 1), (4, 1), (5, 2)},
    ),
    "lag_alerts": (
        "true",
        "poll_id, indexed_height, is_alert, lag_events_total",
        {(1, 2, False, 0), (2, 1, True, 1), (4, 2, True, 2), (5, 6, False, 2)},
    ),
    "time_to_finality": (
        "true",
        "id, wait_seconds",
        {(11, 15), (13, 15), (14, 15), (15, 40)},
    ),
    "duration_histogram": (
        "upper_bound IN ('0.25', '0.5', '5', '10')",
        "upper_bound, bucket_count",
        {("0.25", 0), ("0.5", 1), ("5", 1), ("10", 2)},
    ),
    "service_downtime": (
        "true",
        "run_id, ending, downtime_seconds",
        {(9, "crashed", 60), (3, "open", None)},
    ),
    "metrics_exposition": (
        "startswith(series, 'current_block_height')",
        "value",
        {(6,)},
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data = Dataset.create(
        tmp_path_factory.mktemp("examples"),
        chain_settings=[{"chain_id": 1, "chain_name": "test", "safe_depth": 1}],
        watched_addresses=[{"address": BOB, "reason": "deposit"}] * 2,
        stored_blocks=BLOCKS,
        stored_transfers=TRANSFERS,
        read_requests=REQUESTS,
        tip_polls=POLLS,
        run_events=EVENTS,
    )

    def collect_job_rows(job_name: str) -> list:
        condition, columns, _ = EXAMPLES[job_name]
        return (
            JOBS[job_name](spark, data.path)
            .filter(condition)
            .select(*columns.split(", "))
            .collect()
        )

    return run_selected(request, collect_job_rows)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_result(results, name):
    actual = results[name].result()
    expected = EXAMPLES[name][2]
    assert set(map(tuple, actual)) == expected and len(actual) == len(expected)
