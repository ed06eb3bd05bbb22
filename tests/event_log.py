"""Collect read, shuffle and write metrics from the Spark event log."""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_LABEL_PROPERTY = "chainlake.test.label"


def rows_read(spark: SparkSession, folder: Path) -> AbstractContextManager[Counter]:
    """Count the rows read from files."""
    return _collect_task_metrics(
        spark, folder, lambda metrics: metrics["Input Metrics"]["Records Read"]
    )


def measure_io_bytes(
    spark: SparkSession, folder: Path
) -> AbstractContextManager[Counter]:
    """Measure the total bytes shuffled, spilled to disk and written."""

    def get_io_bytes(metrics: dict) -> int:
        shuffle_bytes = metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        return (
            shuffle_bytes
            + metrics["Disk Bytes Spilled"]
            + metrics["Output Metrics"]["Bytes Written"]
        )

    return _collect_task_metrics(spark, folder, get_io_bytes)


@contextmanager
def _collect_task_metrics(
    spark: SparkSession, folder: Path, of_task: Callable[[dict], int]
) -> Iterator[Counter]:
    """Log events for the `with` block only. On exit, fill the yielded counter with task metric totals per label."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    stage_labels = {}
    with open(folder / "events") as log_file:
        for line in log_file:
            if line.startswith('{"Event":"SparkListenerStageSubmitted"'):
                event = json.loads(line)
                stage_labels[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                    _LABEL_PROPERTY
                )
            elif line.startswith(
                '{"Event":"SparkListenerTaskEnd"'
            ) and "Task Metrics" in (event := json.loads(line)):
                totals[stage_labels.get(event["Stage ID"])] += of_task(
                    event["Task Metrics"]
                )


@contextmanager
def labelled(spark: SparkSession, label: str) -> Iterator[None]:
    """Label the Spark jobs submitted by this thread and by any threads or streaming queries it starts."""
    spark.sparkContext.setLocalProperty(_LABEL_PROPERTY, label)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_LABEL_PROPERTY, None)
