import hashlib
import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chainlake.llm.exact_dedup import StreamingDeduplicator
from chainlake.llm.words import ascii_lower
from chainlake.sources import files
from tests.llm.support import CLASHING_COLUMNS, documents, fold


def land(spark, source_dir: Path, rows: list[tuple]) -> None:
    documents(spark, rows).write.mode("append").parquet(str(source_dir))


def collect_decisions(stream: StreamingDeduplicator) -> Counter:
    return Counter(map(tuple, stream.decisions().drop("locator").collect()))


def reference_decisions(rows: list[tuple]) -> Counter:
    groups, decisions = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[fold(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).digest()
        decisions.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return decisions


@pytest.mark.parametrize("key_bytes", [32, 1])
def test_deduplication_is_exact_across_restarts_and_key_collisions(
    spark, tmp_path, key_bytes
):
    rng, source_dir, rows = random.Random(0), tmp_path / "new documents", []
    texts = [None, "", " ", "É", "é", "long " * 50_000, "LONG " * 50_000]
    texts += [f"{word} {number}" for word in ("text", "TEXT") for number in range(120)]
    for _ in range(2):
        batch = [
            (rng.choice([None, *range(200)]), text)
            for text in [*rng.choices(texts, k=200), *texts[:7]]
        ]
        land(spark, source_dir, batch + batch[:20])
        rows += batch + batch[:20]
        stream = StreamingDeduplicator(
            spark,
            str(source_dir),
            str(tmp_path / "state"),
            normalize=ascii_lower,
            key_bytes=key_bytes,
        )
        assert collect_decisions(stream.catch_up()) == reference_decisions(rows)
    deduplicated = stream.kept_documents()
    assert deduplicated.columns == ["doc_id", "text", "source", *CLASHING_COLUMNS]
    assert sorted(fold(row.text) for row in deduplicated.collect()) == sorted(
        {fold(text) for _, text in rows}
    )


def test_partitioned_source_matches_reference_across_restarts(spark, tmp_path):
    rows, source_dir = [], str(tmp_path / "docs")
    for batch in (
        [(1, "a", "web"), (2, "a", "books"), (3, "b", None)],
        [(4, "b", "news"), (0, "a", "web")],
    ):
        documents(spark, batch).write.mode("append").partitionBy("source").parquet(
            source_dir
        )
        rows += [row[:2] for row in batch]
        stream = StreamingDeduplicator(
            spark, source_dir, str(tmp_path / "state")
        ).catch_up()
        assert collect_decisions(stream) == reference_decisions(rows)
    assert sorted(stream.kept_documents().select("doc_id", "source").collect()) == [
        (2, "books"),
        (4, "news"),
    ]


def test_replay_is_idempotent_after_crash_following_batch_write(
    spark, tmp_path, monkeypatch
):
    rows = [(1, "a"), (2, "a"), (3, "b")]
    original_publish = files.publish_text
    land(spark, tmp_path / "docs", rows)
    stream = StreamingDeduplicator(
        spark, str(tmp_path / "docs"), str(tmp_path / "state")
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            files, "publish_text", lambda *args: original_publish(*args) or 1 / 0
        )
        stream.catch_up()
    land(spark, tmp_path / "docs", [(0, "b")])
    assert collect_decisions(stream.catch_up()) == reference_decisions(
        [*rows, (0, "b")]
    )
    conf = json.loads(
        (tmp_path / "state/progress/offsets/0").read_text().splitlines()[1]
    )["conf"]
    assert conf["spark.sql.streaming.stateStore.providerClass"].endswith(
        "RocksDBStateStoreProvider"
    )


def test_key_match_against_deleted_source_file_raises(spark, tmp_path):
    land(spark, tmp_path / "docs", [(1, "a")])
    stream = StreamingDeduplicator(spark, str(tmp_path / "docs")).catch_up()
    documents(spark, [(2, "a")]).write.mode("overwrite").parquet(str(tmp_path / "docs"))
    with pytest.raises(StreamingQueryException, match="changed or gone"):
        stream.catch_up()


def test_empty_input_returns_no_decisions(spark, tmp_path):
    land(spark, tmp_path / "docs", [])
    stream = StreamingDeduplicator(spark, str(tmp_path / "docs"))
    assert not collect_decisions(stream) and not collect_decisions(stream.catch_up())
