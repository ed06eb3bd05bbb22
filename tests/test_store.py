"""Tests for the store's atomic commits, upserts, deletes, partition pruning and time travel."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from chainlake.plans import reads
from chainlake.primitives.keyed import DELETED
from chainlake.sources import scratch
from chainlake.sources import store as store_module
from chainlake.sources.store import BLOCKS, TRANSFERS, Store, Table
from tests.dirty_data import START
from tests.event_log import labelled, rows_read
from tests.support import Dataset, get_query_plan, shrink_buckets

SCHEMA = "chain_id BIGINT, number BIGINT, note STRING"
NOTES_TABLE = Table("notes", SCHEMA, ["note"], "number", ["note"])
DIARY_TABLE = Table("diary", SCHEMA)


def count_partitions(folders) -> Counter:
    return Counter(folder.partition("/")[2] for folder in folders)


def test_upserts_move_and_delete_rows_across_partition_rewrites(spark, monkeypatch):
    shrink_buckets(monkeypatch, heights=100)
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 2)
    rng, store, latest_by_key, appended_rows, versions = (
        random.Random(0),
        Store(spark),
        {},
        [],
        [],
    )
    for batch_size in (5, 1500, 5, 5, 5):
        keys = rng.sample(range(2 * batch_size), batch_size)
        changes = [
            (1, rng.randrange(-150, 150), str(key), rng.random() < 0.3) for key in keys
        ]
        with store.transaction() as transaction:
            df = spark.createDataFrame(
                changes, f"{SCHEMA}, {DELETED} BOOLEAN"
            ).coalesce(1)
            written_df = transaction.add(
                NOTES_TABLE,
                df,
                moved_from=transaction.before.read_matching(NOTES_TABLE, df, ["note"]),
            )
            transaction.add(DIARY_TABLE, written_df.drop(DELETED))
        latest_by_key |= {change[2]: change for change in changes}
        appended_rows += [change[:3] for change in changes]
        versions.append(
            sorted(change[:3] for change in latest_by_key.values() if not change[3])
        )
    snapshot = Store(spark, store.root).snapshot()
    assert sorted(snapshot.read(DIARY_TABLE).collect()) == sorted(appended_rows)
    assert [
        sorted(store.snapshot(i + 1).read(NOTES_TABLE).collect())
        for i in range(len(versions))
    ] == versions
    assert count_partitions(snapshot.folders["notes"]).keys() == {
        f"chain=1/height_bucket={n}" for n in range(-2, 2)
    }
    assert all(
        max(count_partitions(folders).values()) <= 2
        for folders in snapshot.folders.values()
    )


def test_height_reads_prune_partitions_and_upserts_rewrite_only_affected_partitions(
    spark, monkeypatch, tmp_path
):
    shrink_buckets(monkeypatch, heights=100)
    store = Store(spark)
    for id_range in ((0, 1000), (411, 412), (995, 1010)):
        with store.transaction() as transaction:
            transaction.add(
                NOTES_TABLE,
                spark.range(*id_range).selectExpr(
                    "id % 2 AS chain_id", "id number", "string(id) note"
                ),
            )
    range_df = store.snapshot().read_ranges(
        NOTES_TABLE, spark.sql("SELECT 1L AS chain_id, 411L AS low, 413L AS high")
    )
    with rows_read(spark, tmp_path) as read_counts, labelled(spark, "by height"):
        assert sorted(range_df.collect()) == [(1, 411, "411"), (1, 413, "413")]
    plan = get_query_plan(range_df, "formatted")
    assert re.search(
        r"PartitionFilters: .*\(chain#\d+L = 1\), \(height_bucket#\d+L >= 4\)", plan
    )
    assert read_counts["by height"] == 50 and "Exchange" not in plan

    v1, v2, v3 = (
        set(store.snapshot(version).folders["notes"]) for version in (1, 2, 3)
    )
    assert (
        count_partitions(v1 - v2)
        == count_partitions(v2 - v1)
        == {"chain=1/height_bucket=4": 1}
    )
    assert count_partitions(v2 - v3).keys() == {
        "chain=0/height_bucket=9",
        "chain=1/height_bucket=9",
    }


def test_bloom_filters_skip_row_groups_for_hash_and_token_lookups(
    spark, monkeypatch, tmp_path
):
    shrink_buckets(monkeypatch, heights=1000)
    hash_exprs = (
        "sha2(string(id), 256) AS " + column
        for column in ("hash", "tx_hash", "token_address")
    )
    df = spark.range(20_000).selectExpr(
        "id", "1L chain_id", "id number", "id block_number", "0 log_index", *hash_exprs
    )
    lookup_hashes = [
        row.hash for row in df.filter("id % 10000 BETWEEN 500 AND 519").collect()
    ]
    base_request = {"chain_id": 1, "requested_at": START, "log_index": 0}
    requests = [
        base_request | {"request_id": request_id, "op": op, "hash": hash_value}
        for op in ("block_by_hash", "transfer_by_key")
        for request_id, hash_value in enumerate([*lookup_hashes, "it's unknown", None])
    ]
    data = Dataset.create(tmp_path / "data", read_requests=requests)
    with Store(spark, data.path).transaction() as transaction:
        transaction.replace_all({BLOCKS: df, TRANSFERS: df})
    with rows_read(spark, tmp_path) as read_counts:
        for job in (reads.blocks_by_id_or_hash, reads.transfers_by_key):
            with labelled(spark, job.__name__):
                assert Counter(
                    row.found for row in job(spark, data.path).collect()
                ) == {True: 40, False: 2}
        with labelled(spark, "token"):
            assert (
                transaction.after.read(TRANSFERS)
                .filter(f"token_address = '{lookup_hashes[0]}'")
                .count()
                == 1
            )
    assert read_counts["token"] == 1000
    assert (
        2000 <= read_counts["blocks_by_id_or_hash"] < 3000
        and 2000 <= read_counts["transfers_by_key"] < 3000
    )


def test_failed_transaction_leaves_tables_unchanged(spark):
    store = Store(spark)
    df = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    with pytest.raises(OSError), store.transaction() as transaction:
        transaction.add(NOTES_TABLE, df)
        assert store.read(NOTES_TABLE).isEmpty()
        raise OSError("made-up failure")
    assert store.snapshot().version == 0 and store.read(NOTES_TABLE).isEmpty()


def test_concurrent_write_conflict_fails_second_commit(spark):
    store = Store(spark)
    df = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.add(NOTES_TABLE, df)
        with Store(spark, store.root).transaction() as concurrent_transaction:
            concurrent_transaction.add(DIARY_TABLE, df)
    assert list(store.snapshot().folders) == ["diary"]


def test_add_rejects_unmaterialized_seed_table(spark):
    df = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    with pytest.raises(ValueError), Store(
        spark, seeds={NOTES_TABLE: df}
    ).transaction() as transaction:
        transaction.add(NOTES_TABLE, df)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        (file_uri,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
