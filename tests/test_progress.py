"""Tests that micro-batch metrics are written to the store exactly once, using synthetic progress events."""

from types import SimpleNamespace

import pytest

from chainlake.sources.store import Store
from chainlake.streaming.progress import STREAM_BATCHES, ProgressLog


def make_progress_event(batch_id: int, query_id: str = "own") -> SimpleNamespace:
    progress = SimpleNamespace(
        id=query_id,
        batchId=batch_id,
        timestamp="2024-01-01T00:00:00.000Z",
        durationMs={"triggerExecution": 1500, "addBatch": 1000},
        numInputRows=200,
        stateOperators=[],
    )
    return SimpleNamespace(progress=progress)


def test_failed_transaction_does_not_lose_or_duplicate_batch_metrics(spark):
    progress_log = ProgressLog(store := Store(spark))
    progress_log.onQueryStarted(SimpleNamespace(id="own", name=store.root))
    progress_log.onQueryProgress(make_progress_event(0))
    with pytest.raises(TimeoutError), store.transaction() as transaction:
        progress_log.write(transaction)
        raise TimeoutError
    for event in (
        make_progress_event(1),
        make_progress_event(7, "another stream"),
        make_progress_event(2),
    ):
        progress_log.onQueryProgress(event)
        with store.transaction() as transaction:
            progress_log.write(transaction)
    assert sorted(
        store.read(STREAM_BATCHES).select("batch_id", "duration_s").collect()
    ) == [(n, 1.5) for n in range(3)]
