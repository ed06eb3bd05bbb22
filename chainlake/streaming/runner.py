"""Stream a feed into a store with exactly-once semantics."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from threading import Event, Thread
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chainlake.primitives.keyed import union_by_name
from chainlake.sources.layout import HEX_CODEC
from chainlake.sources.scratch import materialize_observed, scratch_scope
from chainlake.sources.store import Store, Table
from chainlake.streaming.keyed_state import disk_backed_state

log = logging.getLogger(__name__)

DEFAULT_POLL_SECONDS = 12
MIN_POLL_SECONDS = 1
# Exponential backoff is capped at this many poll intervals. Retries are unlimited.
MAX_BACKOFF_INTERVALS = 16
# Time allowed for an in-flight batch to finish after the stop signal.
GRACE_SECONDS = 60
DEFAULT_DEADLINE_SECONDS = 300

_FEED_PART_COLUMN = "_feed_part"


@dataclass
class Polling:
    """Settings for continuous mode: poll for new files every `seconds` until `stop` is set.

    A batch that exceeds `deadline_seconds` is cancelled and retried. The limit doubles after each timeout,
    so that a large but healthy batch eventually completes.
    """

    seconds: float = DEFAULT_POLL_SECONDS
    stop: Event = field(default_factory=Event)
    deadline_seconds: float = DEFAULT_DEADLINE_SECONDS

    def __post_init__(self) -> None:
        self.seconds = max(self.seconds, MIN_POLL_SECONDS)

    def pause_after(self, failures: int) -> float:
        return self.seconds * min(2 ** max(failures - 1, 0), MAX_BACKOFF_INTERVALS)


def follow(
    feed: DataFrame | Mapping[str, DataFrame],
    store: Store,
    merge: Callable[..., None],
    table: Table,
    polling: Polling | None = None,
) -> DataFrame:
    """Merge each micro-batch of the feed into the store, then return `table`, the stream's main output.

    `merge` receives a transaction and the batch. If the feed contains several named streams, which may be stateful,
    their batches are passed together as keyword arguments. The checkpoint and state live in the store's directory,
    so each store belongs to a single stream.
    """
    spark = store.spark
    last_batch = store.snapshot().last_batch
    if last_batch and not last_batch.startswith(f"{table.name}/"):
        raise ValueError(
            f"{store.root} belongs to another stream, whose last batch was {last_batch}"
        )
    enforce_deadline = (
        _BatchWatchdog(spark, polling.deadline_seconds).enforced
        if polling
        else nullcontext
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark replays a batch if it stopped between the merge and the checkpoint. The committed batch key detects this.
        batch_key = f"{table.name}/{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        if store.snapshot().last_batch == batch_key:
            # The batch must still be evaluated to update the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with enforce_deadline(), scratch_scope(spark), store.transaction(
            batch_key
        ) as transaction:
            if isinstance(feed, DataFrame):
                merge(transaction, batch_df)
            else:
                merge(transaction, **_split_batch(batch_df, feed, spark))
        log.info(
            "committed batch %d of %s as version %d",
            batch_id,
            table.name,
            transaction.after.version,
        )

    stream = feed if isinstance(feed, DataFrame) else _union_feed_parts(feed)
    writer = (
        stream.writeStream.queryName(store.root)
        .outputMode("update")
        .foreachBatch(merge_batch)
    )
    writer = writer.option("checkpointLocation", f"{store.root}/_progress")
    if polling:
        _run_with_retries(
            writer.trigger(processingTime=f"{polling.seconds} seconds"), store, polling
        )
    else:
        _start_query(writer.trigger(availableNow=True), spark).awaitTermination()
    return store.read(table)


class _BatchWatchdog:
    """Fail a batch that exceeds its deadline by cancelling its Spark jobs through a shared job tag."""

    def __init__(self, spark: SparkSession, seconds: float):
        self._context = spark.sparkContext
        self._seconds = seconds
        self._misses = 0

    @contextmanager
    def enforced(self) -> Iterator[None]:
        job_tag = f"chainlake-batch-{uuid4().hex}"
        batch_finished = Event()
        watchdog = Thread(
            target=self._watch, args=(job_tag, batch_finished), daemon=True
        )
        self._context.addJobTag(job_tag)
        self._context.setInterruptOnCancel(True)
        watchdog.start()
        try:
            yield
        finally:
            batch_finished.set()
            watchdog.join()
            self._context.removeJobTag(job_tag)
        self._misses = 0

    def _watch(self, job_tag: str, batch_finished: Event) -> None:
        if batch_finished.wait(seconds := self._seconds * 2**self._misses):
            return
        self._misses += 1
        log.warning(
            "ALERT: a batch has passed its deadline of %g seconds and is cancelled",
            seconds,
        )
        # Cancel repeatedly, since the batch may be between two jobs.
        while not batch_finished.wait(0.1):
            self._context.cancelJobsWithTag(job_tag)


def _union_feed_parts(parts: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(part.withColumn(_FEED_PART_COLUMN, lit(name)) for name, part in parts.items())
    )


def _split_batch(
    batch_df: DataFrame, parts: Mapping[str, DataFrame], spark: SparkSession
) -> dict[str, DataFrame]:
    """Materialize a batch once and read its parts back in the caller's session, where joins can split skewed keys.

    Empty parts get a constant false filter so that Spark prunes the operations that depend on them.
    """
    part_filters = {name: col(_FEED_PART_COLUMN) == name for name in parts}
    count_exprs = {
        name: count_if(condition) for name, condition in part_filters.items()
    }
    materialized_df, counts = materialize_observed(
        batch_df, spark, HEX_CODEC, **count_exprs
    )
    return {
        name: materialized_df.filter(
            part_filters[name] if counts[name] else "false"
        ).select(parts[name].columns)
        for name in parts
    }


def _start_query(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    with disk_backed_state(spark):
        return writer.start()


def _run_with_retries(writer: DataStreamWriter, store: Store, polling: Polling) -> None:
    """Restart the query on failure. A failed batch commits nothing, so it is retried until it succeeds."""
    failures, failed_version = 0, None
    while not polling.stop.is_set():
        query = _start_query(writer, store.spark)
        try:
            _run_until_stopped(query, store, polling.stop)
            return
        except StreamingQueryException:
            version = store.snapshot().version
            failures, failed_version = (
                failures + 1 if version == failed_version else 1
            ), version
            log.exception("a batch failed, %d times in a row now", failures)
            polling.stop.wait(polling.pause_after(failures))
        finally:
            query.stop()


def _run_until_stopped(query: StreamingQuery, store: Store, stop_event: Event) -> None:
    while query.isActive and not stop_event.is_set():
        query.awaitTermination(MIN_POLL_SECONDS)
    if error := query.exception():
        raise error
    version = store.snapshot().version
    deadline = time.monotonic() + GRACE_SECONDS
    while (
        query.status["isTriggerActive"]
        and store.snapshot().version == version
        and time.monotonic() < deadline
    ):
        query.awaitTermination(0.1)
