"""Test that indexing shuffles and writes few bytes per transfer, and that its I/O optimizations preserve results."""

from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import expr

from chainlake.operators import indexer
from chainlake.sources import layout
from chainlake.sources.schemas import TRANSFER_COLUMNS
from chainlake.sources.store import Store, Table
from chainlake.sources.tables import read_table
from chainlake.streaming.service import continuous_service
from tests.dirty_data import (
    START,
    header,
    stored_block,
    stored_transfer,
    transfer_log,
    word,
)
from tests.event_log import measure_io_bytes, labelled
from tests.support import Dataset, assert_rows_equal, collect_rows


def test_catch_up_stays_within_io_budget_per_transfer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "_SMALL_INPUT_BYTES", 0)
    count = 10_000
    dataset = Dataset.create(
        tmp_path / "data",
        chain_settings=[
            {"chain_id": 1, "chain_name": "test", "ingestion_depth": 0, "safe_depth": 3}
        ],
        stored_blocks=[stored_block(n, n) for n in range(100)],
        stored_transfers=[
            stored_transfer(i, (i, 0), (i, 1), block_number=i // 100)
            for i in range(count)
        ],
        raw_blocks=[header(n, n) for n in range(100, 200)],
        raw_logs=[
            transfer_log(i, header(0, i // 100), i, i % 100, (i, 0), (i, 1))
            for i in range(count, 2 * count)
        ],
    )
    with measure_io_bytes(spark, tmp_path) as io_bytes, labelled(spark, "service"):
        status = continuous_service(spark, dataset.path).first()
    assert (status.canonical_blocks, status.canonical_transfers) == (200, 2 * count)
    assert 0 < io_bytes["service"] / status.canonical_transfers < 700


def test_large_write_preserves_strings_and_file_sort_order(spark, monkeypatch):
    monkeypatch.setattr(layout, "_SMALL_INPUT_BYTES", 0)
    # The malformed hex values are synthetic test data.
    texts = [
        word(1),
        word(2).upper(),
        "0x" + "ab" * 5000,
        "0x",
        "0x00",
        "0x0",
        "0xAb",
        "0Xab",
        "0xzz",
        "0xab ",
        "0xé",
    ]
    texts += ["ab", "12", "", "\x00", "\x01ab", "0x١٢", None]
    schema = (
        "chain_id BIGINT, number BIGINT, label STRING, text STRING, texts ARRAY<STRING>"
    )
    table = Table("texts", schema, position="number", order=["label"])
    store = Store(spark)
    rows = [
        {
            "chain_id": 1,
            "number": 100 - n,
            "label": text or "",
            "text": text,
            "texts": text_array,
        }
        for n, (text, text_array) in enumerate(product(texts, (texts, [], None)))
    ]
    with store.transaction() as transaction:
        transaction.add(table, spark.createDataFrame(rows, schema))
    (file,) = Path(store.root).rglob("*.parquet")
    assert pq.ParquetFile(file).read().to_pylist() == sorted(
        rows, key=lambda row: (row["label"], row["number"])
    )


def test_index_all_transfers_matches_index_transfers(spark, tmp_path):
    states = list(
        product((1, 2, 3, 4), (5, 15, 25), (True, False, None), (None, START))
    )
    # Each state has two rows, one of which is upserted. Adjacent states share their keys.
    stored_rows = [
        stored_transfer((n // 2, is_upserted), "x", "y", n, block_number=height)
        | {
            "chain_id": chain_id,
            "is_canonical": is_canonical,
            "reorg_detected_at": reorged_at,
        }
        for (n, (chain_id, height, is_canonical, reorged_at)), is_upserted in product(
            enumerate(states), (True, False)
        )
    ]
    transfers_df = read_table(
        spark,
        Dataset.create(tmp_path / "old", stored_transfers=stored_rows).path,
        "stored_transfers",
    )
    upserts = [row | {"value": "999"} for row in stored_rows[::4]] + [
        stored_transfer("new", "x", "y", block_number=12)
    ]
    decoded_df = read_table(
        spark,
        Dataset.create(tmp_path / "new", stored_transfers=upserts).path,
        "stored_transfers",
    )
    rollbacks = [(1, 10, None), (2, None, 20), (3, None, None)]
    plans_df = spark.createDataFrame(
        rollbacks, "chain_id BIGINT, ancestor BIGINT, clash_at BIGINT"
    )
    args = (
        transfers_df,
        plans_df,
        decoded_df.select(*TRANSFER_COLUMNS),
        expr("TIMESTAMP_NTZ '2030-01-01'"),
    )
    assert_rows_equal(
        indexer.index_all_transfers(*args), collect_rows(indexer.index_transfers(*args))
    )
