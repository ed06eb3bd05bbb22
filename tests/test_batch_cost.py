"""Test that the rows a stream reads for one block of 200 transfers do not grow with store size or input history."""

from datetime import timedelta

import pytest

from chainlake.jobs import find_jobs
from chainlake.operators import indexer
from chainlake.sources.store import Store
from tests.dirty_data import (
    START,
    address,
    finalizer_poll,
    header,
    stored_block,
    stored_transfer,
    transfer_log,
)
from tests.event_log import labelled, rows_read
from tests.support import Dataset, run_selected, shrink_buckets

JOBS = find_jobs()
STREAMING_JOBS = (
    """continuous_service stream_dedup_logs stream_token_windows stream_index_transfers
    stream_confirmed_deposits stream_token_balances stream_journal_snapshot stream_finalizer
    stream_reorg_alerts""".split()
)
STATIC_TABLES = {
    "chain_settings": [
        {
            "chain_id": 1,
            "chain_name": "test",
            "start_block": 1,
            "ingestion_depth": 0,
            "safe_depth": 3,
        }
    ],
    "watched_addresses": [{"address": address("customer"), "reason": "deposit"}],
}


def generate_feeds(heights: range, transfers_per_block: int) -> dict[str, list[dict]]:
    logs, calls = [], []
    for n in heights:
        calls.append(
            stored_block(0, n)
            | {"seq": 256 * n, "op": "save_block", "height": n, "called_at": START}
        )
        for i in range(transfers_per_block):
            log = transfer_log(
                256 * n + i, header(n, n), (n, i), i, sender=(n, i), receiver="customer"
            )
            logs.append(log | {"received_at": START + timedelta(seconds=n)})
            save_call = stored_transfer((n, i), "x", "y") | {
                "seq": 256 * n + 1 + i,
                "op": "save_transfer",
            }
            calls.append(calls[-1] | save_call)
    calls.append(
        calls[-1]
        | {
            "seq": 256 * heights[-1] + 255,
            "op": "mark_finalized",
            "height": heights[-1] - 3,
        }
    )
    headers = [header(n, n) for n in heights]
    polls = [finalizer_poll(n, n) for n in heights]
    return {
        "raw_blocks": headers,
        "raw_logs": logs,
        "store_calls": calls,
        "tip_polls": polls,
    }


@pytest.fixture(scope="module")
def costs(request, spark, tmp_path_factory):
    """Count the rows each job reads from all files to process one new block, after a short and a long history."""
    base_dir = tmp_path_factory.mktemp("costs")

    def prepare_history(name: str, num_blocks: int) -> tuple[str, str]:
        dataset = Dataset.create(
            base_dir / f"{name}-{num_blocks}",
            **STATIC_TABLES,
            **generate_feeds(range(1, num_blocks), 10),
        )
        if name == "stream_finalizer":
            dataset.land(
                stored_blocks=[stored_block(n, n) for n in range(1, num_blocks + 1)]
            )
        JOBS[name](spark, dataset.path, (store := Store(spark)).root)
        dataset.land(**generate_feeds(range(num_blocks, num_blocks + 1), 200))
        return dataset.path, store.root

    def process_new_block(name: str) -> None:
        for size, paths in zip(("small", "large"), histories[name].result()):
            with labelled(spark, f"{name} {size}"):
                JOBS[name](spark, *paths)

    with pytest.MonkeyPatch.context() as monkeypatch:
        shrink_buckets(monkeypatch, heights=100)
        monkeypatch.setattr(indexer, "MAX_REORG_DEPTH", 10)
        # These stores hold 880 and 17,880 transfers.
        histories = run_selected(
            request,
            lambda name: (prepare_history(name, 89), prepare_history(name, 1789)),
        )
        with rows_read(spark, base_dir) as row_counts:
            runs = run_selected(request, process_new_block)
    return lambda name: runs[name].result() or (
        row_counts[f"{name} small"],
        row_counts[f"{name} large"],
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_rows_read_per_block_do_not_scale_with_store_size(costs, name, record_property):
    small_store_reads, large_store_reads = costs(name)
    record_property("rows_read", (small_store_reads, large_store_reads))
    assert 0 < large_store_reads <= 1.1 * small_store_reads
