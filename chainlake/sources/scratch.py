"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast

from chainlake.sources import files

BROADCAST_LIMIT_BYTES = 8 << 20
MAX_PINNED_ROWS = 4096

_scoped_folder: ContextVar[files.ScratchFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_application_folders: dict[str, files.ScratchFolder] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chainlake-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory and delete it on exit, along with everything materialized inside the block."""
    folder = files.ScratchFolder(spark, shared_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield folder.path
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute `rows` once and truncate the lineage. This also gives the planner accurate size statistics.

    Files are compressed with `codec`, which defaults to the session's setting.
    """
    return _write_and_read(rows, _new_path(rows.sparkSession), codec)


def materialize_observed(
    rows: DataFrame,
    spark: SparkSession | None = None,
    codec: str | None = None,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, object]]:
    """Materialize `rows`, collecting `aggregates` as observed metrics. The rows are read back using `spark`."""
    spark = spark or rows.sparkSession
    observation = Observation()
    path = _new_path(spark)
    observed = rows.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    observed.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path), observation.get


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if it is within the size limit.

    Otherwise, materializing still lets Spark split skewed partitions on the other side. Spark skips that
    optimization when either side comes directly from an aggregation.
    """
    path = _new_path(rows.sparkSession)
    return broadcast_if_small(_write_and_read(rows, path), path)


def pin(rows: DataFrame) -> DataFrame:
    """Compute a small summary, such as one row per chain, once for reuse in several joins.

    Up to `MAX_PINNED_ROWS` rows are inlined in the query plan, which avoids writing files and lets Spark eliminate
    joins with an empty summary. Larger summaries are materialized.
    """
    collected = rows.limit(MAX_PINNED_ROWS + 1).toArrow()
    if len(collected) > MAX_PINNED_ROWS:
        return materialize_lookup(rows)
    return _hint_broadcast(
        rows.sparkSession.createDataFrame(collected, rows.schema)
        if len(collected)
        else rows.limit(0)
    )


def broadcast_if_small(rows: DataFrame, path: str) -> DataFrame:
    """Mark rows read from `path` for broadcast if within the size limit. Larger inputs use a regular shuffle join."""
    is_small = files.size_in_bytes(rows.sparkSession, path) <= BROADCAST_LIMIT_BYTES
    return _hint_broadcast(rows) if is_small else rows


def _hint_broadcast(small_df: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the auto-broadcast threshold is explicitly set and non-negative.

    By default, Spark already broadcasts inputs known to be this small, and a hint would only flood the log with
    warnings. A negative threshold means the user has disabled broadcasts.
    """
    threshold = small_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", None
    )
    return (
        small_df
        if threshold is None or threshold.startswith("-")
        else broadcast(small_df)
    )


def _new_path(spark: SparkSession) -> str:
    folder = _scoped_folder.get()
    if folder is None:
        app_id = spark.sparkContext.applicationId
        if app_id not in _application_folders:
            _application_folders[app_id] = files.ScratchFolder(spark, shared_dir(spark))
        folder = _application_folders[app_id]
    return f"{folder.path}/{uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
