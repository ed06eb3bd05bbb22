"""Record Spark's streaming progress metrics: batch duration, input row count and state size."""

from collections import deque
from datetime import datetime
from threading import Event

import pyarrow as pa
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from chainlake.sources.layout import partition_by_time
from chainlake.sources.store import Store, Table, Transaction

# `duration_s` is the total batch time, including file listing (`listing_s`) and merging into the store (`merge_s`).
STREAM_BATCHES = Table(
    "stream_batches",
    """batch_id BIGINT, started_at TIMESTAMP_NTZ, duration_s DOUBLE, listing_s DOUBLE, merge_s DOUBLE,
    input_rows BIGINT, state_rows BIGINT, state_bytes BIGINT""",
    split=partition_by_time("started_at", hours=24),
)

_FINAL_REPORT_TIMEOUT_SECONDS = 10


class ProgressLog(StreamingQueryListener):
    """Context manager that collects metrics for a store's stream. Spark reports each batch after it commits."""

    def __init__(self, store: Store):
        self._store = store
        self._unwritten = deque()
        self._query_id = None
        self._has_ended = Event()
        self._offered, self._offered_to = [], 0

    def __enter__(self) -> "ProgressLog":
        self._store.spark.streams.addListener(self)
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self._has_ended.wait(_FINAL_REPORT_TIMEOUT_SECONDS)
        self._store.spark.streams.removeListener(self)

    def write(self, transaction: Transaction) -> None:
        """Add uncommitted batch metrics to STREAM_BATCHES, including any from a failed transaction."""
        if transaction.before.written_at(STREAM_BATCHES) >= self._offered_to:
            self._offered = []
        self._offered += [
            self._unwritten.popleft() for _ in range(len(self._unwritten))
        ]
        if self._offered:
            self._offered_to = transaction.after.version
            metrics = self._store.spark.createDataFrame(
                pa.Table.from_pylist(self._offered), STREAM_BATCHES.schema
            )
            transaction.add(STREAM_BATCHES, metrics)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._store.root:
            self._query_id = event.id
            self._has_ended.clear()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.id == self._query_id and "addBatch" in progress.durationMs:
            self._unwritten.append(
                {
                    "batch_id": progress.batchId,
                    "started_at": datetime.fromisoformat(progress.timestamp).replace(
                        tzinfo=None
                    ),
                    "duration_s": progress.durationMs["triggerExecution"] / 1000,
                    "listing_s": progress.durationMs.get("latestOffset", 0) / 1000,
                    "merge_s": progress.durationMs["addBatch"] / 1000,
                    "input_rows": progress.numInputRows,
                    "state_rows": sum(
                        state.numRowsTotal for state in progress.stateOperators
                    ),
                    "state_bytes": sum(
                        state.memoryUsedBytes for state in progress.stateOperators
                    ),
                }
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.id == self._query_id:
            self._has_ended.set()
