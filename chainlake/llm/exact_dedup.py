"""Exact deduplication of an append-only document directory, using stateful streaming.

Spark's RocksDB state store keeps one entry per digest, with no TTL: the id of the first document with that digest,
and a *locator* (file and row) for its text. The text itself is not stored in state. When a digest matches, both
texts are fetched by locator and compared in full, so a hash collision cannot drop a document.
"""

from collections.abc import Callable
from itertools import count, takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from chainlake.llm.documents import nest_documents, unnest_documents
from chainlake.primitives.keyed import prune_to_values
from chainlake.sources import files
from chainlake.sources.scratch import (
    materialize,
    materialize_lookup,
    scratch_scope,
    shared_dir,
)
from chainlake.sources.store import empty_frame
from chainlake.sources.tables import MAX_BYTES_PER_BATCH

_STATE_STORE = "spark.sql.streaming.stateStore"
_STREAM_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "256",
    # Disable preallocation, which reserves megabytes of disk per partition regardless of state size.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}
_LOCATOR_SCHEMA = "STRUCT<file: BIGINT, row: BIGINT>"
_OCCURRENCES_SCHEMA = f"doc_id BIGINT, digest BINARY, locator {_LOCATOR_SCHEMA}, first_locator {_LOCATOR_SCHEMA}, colliding_text STRING"


class StreamingDeduplicator:
    """Deduplicate the Parquet documents at `source`: a file, or a flat or partitioned directory of immutable files.

    Texts are duplicates if they are byte-identical after `normalize`; null is treated as empty. Every row is a
    separate document, even if its id is duplicated or null. Texts are never truncated. Other columns are ignored,
    and empty input produces empty output.

    `state_dir` holds the checkpoint and committed results. Reuse it with the same settings to resume after a stop
    or failure; by default a new one is created in the shared directory. The state key is the first `key_bytes` bytes
    of the SHA-256 digest. A shorter key reduces state size without affecting correctness.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str | None = None,
        *,
        normalize: Callable[[Column], Column] = lambda text: text,
        key_bytes: int = 32,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._normalize = normalize
        self._key_bytes = key_bytes
        self._state_dir = (
            state_dir or f"{shared_dir(spark)}/chainlake-dedup-{uuid4().hex}"
        )
        self._schema = spark.read.parquet(source).schema

    def catch_up(
        self, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> "StreamingDeduplicator":
        """Ingest the files added since the last call, committing each micro-batch as it completes."""
        stream_session = self._spark.newSession()
        for name, value in (_STREAM_SETTINGS | self._spark.conf.getAll).items():
            if name.startswith(_STATE_STORE) or stream_session.conf.isModifiable(name):
                stream_session.conf.set(name, value)
        reader = stream_session.readStream.schema(self._schema).option(
            "maxFileAge", "36500d"
        )
        # The file source needs a glob to read a single file, but partition discovery only works without a glob.
        parent_dir, _, name = self._source.rpartition("/")
        path = (
            self._source
            if files.is_folder(self._spark, self._source)
            else f"{parent_dir or '.'}/{{{name}}}"
        )
        incoming = _with_locator(
            reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)
        ).select(
            col("doc.doc_id").cast("long").alias("doc_id"),
            unhex(sha2(self._content(), 256)).alias("digest"),
            "locator",
        )
        incoming = incoming.withColumn("key", substring("digest", 1, self._key_bytes))
        state = incoming.groupBy("key").agg(
            expr("min(struct(now() AS batch_time, doc_id, locator)) AS first")
        )
        (
            incoming.unionByName(state, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._state_dir}/progress")
            .foreachBatch(self._take_batch)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        return self

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` for each ingested row.

        Each duplicate group keeps exactly one row, one with the largest id, so a later row can replace it.
        """
        batch_dirs = [
            f"{self._state_dir}/{files.read_text(self._spark, marker)}"
            for marker in self._markers()
        ]
        reader = self._spark.read.schema(_OCCURRENCES_SCHEMA)
        occurrences = (
            reader.parquet(*batch_dirs)
            if batch_dirs
            else empty_frame(self._spark, _OCCURRENCES_SCHEMA)
        )
        occurrences = occurrences.withColumn(
            "content", struct("first_locator", "colliding_text")
        )
        canonical_row = F.max(struct("doc_id", "locator")).alias("keeper")
        groups = occurrences.groupBy("content").agg(
            canonical_row, F.count("*").alias("size")
        )
        return occurrences.join(
            materialize_lookup(groups.filter("size > 1")), "content", "left"
        ).selectExpr(
            "doc_id",
            "coalesce(keeper.doc_id, doc_id) AS keep_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(keeper.locator = locator, true) AS kept",
            "digest",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows with all source columns, fetched by locator."""
        return unnest_documents(
            self._fetch(self.decisions().filter("kept").select("locator"))
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch idempotently. A replayed batch must still be evaluated to update the state store."""
        with scratch_scope(self._spark) as scratch_dir:
            # Read back in the caller's session, which handles skewed joins. A stateful stream's session does not.
            batch_df.write.parquet(path := f"{scratch_dir}/batch")
            staged_df = self._spark.read.schema(batch_df.schema).parquet(path)
            if not files.exists(self._spark, self._marker(batch_id)):
                batch_dir = f"sightings/{batch_id}-{uuid4().hex}"
                self._check_hits(staged_df).write.parquet(
                    f"{self._state_dir}/{batch_dir}"
                )
                files.publish_text(self._spark, self._marker(batch_id), batch_dir)

    def _check_hits(self, batch_df: DataFrame) -> DataFrame:
        """Return each incoming row with its key's first locator, plus its own text if there is a hash collision."""
        first_locators = batch_df.filter("first IS NOT NULL").selectExpr(
            "key", "first.locator AS first_locator"
        )
        occurrences = materialize(
            batch_df.filter("first IS NULL")
            .join(first_locators, "key")
            .drop("key", "first")
        )
        key_matches = occurrences.filter("locator != first_locator").select(
            "locator", "first_locator"
        )
        locators = key_matches.unionByName(
            key_matches.selectExpr(
                "first_locator AS locator", "first_locator"
            ).distinct()
        )
        texts = materialize(
            self._fetch(locators).select(
                "locator", "first_locator", self._content().alias("text")
            )
        )
        if texts.count() != locators.count():
            raise RuntimeError(
                f"files under {self._source} have changed or gone since they were taken in"
            )
        originals = texts.filter("locator = first_locator").selectExpr(
            "first_locator", "text AS original"
        )
        mismatches = (
            texts.filter("locator != first_locator")
            .join(originals, "first_locator")
            .filter("text != original")
        )
        collisions = materialize_lookup(
            mismatches.selectExpr("locator", "text AS colliding_text")
        )
        return occurrences.join(collisions, "locator", "left")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Join each row to its source `doc` on `locator`, pruning the scan when only a few files are referenced."""
        locators = materialize_lookup(locators)
        docs = _with_locator(
            self._spark.read.schema(self._schema).parquet(self._source)
        ).select("*", "locator.file")
        return (
            prune_to_values(docs, locators.select("locator.file"), "file")
            .drop("file")
            .join(locators, "locator")
        )

    def _content(self) -> Column:
        return self._normalize(coalesce("doc.text", lit("")))

    def _marker(self, batch_id: int) -> str:
        return f"{self._state_dir}/recorded/{batch_id}"

    def _markers(self) -> list[str]:
        return list(
            takewhile(
                lambda marker: files.exists(self._spark, marker),
                map(self._marker, count()),
            )
        )


def _with_locator(docs: DataFrame) -> DataFrame:
    """Nest each document and add its locator. Files are identified by path hash to keep the state small."""
    metadata = docs.metadataColumn("_metadata")
    locator = struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    )
    return nest_documents(docs, locator=locator)
