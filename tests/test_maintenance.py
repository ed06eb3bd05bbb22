"""Tests for the results, writes and idempotency of upsert, correction, repair and migration jobs."""

from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest

from chainlake.plans import maintenance
from chainlake.sources.store import BLOCKS, TRANSFERS, Store
from chainlake.sources.tables import read_table, seeded_store
from tests import models
from tests.dirty_data import START, stored_block, stored_transfer, word
from tests.support import Dataset, assert_rows_equal, collect_rows


def with_actions(
    rows_by_key: dict, existing_keys: set, upserted_keys: set
) -> list[dict]:
    def get_action(key: tuple) -> str:
        return (
            "untouched"
            if key not in upserted_keys
            else "matched" if key in existing_keys else "inserted"
        )

    return [row | {"action": get_action(key)} for key, row in rows_by_key.items()]


def test_upsert_blocks(spark, dataset):
    database = models.Database(dataset.rows("stored_blocks"))
    headers = models.normalize_headers(dataset.rows("raw_blocks"))
    existing_keys = set(database.blocks)
    for header in headers:
        database.save_block(header)
    result = maintenance.upsert_blocks(spark, dataset.path)
    assert_rows_equal(
        result.drop("id"),
        with_actions(
            database.blocks, existing_keys, set(map(models.block_key, headers))
        ),
    )
    assert_rows_equal(
        result.filter("action != 'inserted'").select("id", "hash"),
        dataset.rows("stored_blocks"),
    )
    assert result.filter("id IS NOT NULL").select("id").distinct().count() == len(
        database.blocks
    )


def test_upsert_transfers(spark, dataset):
    database = models.Database((), dataset.rows("stored_transfers"))
    logs = models.decode_transfer_logs(dataset.rows("raw_logs"))
    existing_keys = set(database.transfers)
    for log in logs:
        database.save_transfer(log)
    expected = with_actions(
        database.transfers, existing_keys, set(map(models.transfer_key, logs))
    )
    assert_rows_equal(maintenance.upsert_transfers(spark, dataset.path), expected)


def test_repair_token_addresses(spark, dataset):
    candidates = defaultdict(set)
    for log in models.decode_transfer_logs(dataset.rows("raw_logs")):
        candidates[models.transfer_key(log), log["block_number"]].add(
            log["token_address"]
        )
    transfers = dataset.rows("stored_transfers")
    missing_token_rows = [row for row in transfers if row["token_address"] == ""]
    for row in missing_token_rows:
        tokens = candidates[models.transfer_key(row), row["block_number"]]
        row["outcome"] = {0: "not_found", 1: "repaired"}.get(len(tokens), "ambiguous")
        row["token_address"] = min(tokens) if len(tokens) == 1 else ""
    store = Store(spark)
    assert_rows_equal(
        maintenance.repair_token_addresses(spark, dataset.path, store.root),
        missing_token_rows,
    )
    assert_rows_equal(store.read(TRANSFERS), transfers)


IDEMPOTENT_JOBS = [
    maintenance.upsert_blocks,
    maintenance.upsert_transfers,
    maintenance.delete_blocks_by_key,
    maintenance.truncate_above_height,
    maintenance.rollback_above_height,
    maintenance.finalize_blocks,
    maintenance.repair_token_addresses,
]


@pytest.mark.parametrize("job", [*IDEMPOTENT_JOBS, maintenance.apply_block_corrections])
def test_incremental_update_matches_full_rewrite(spark, dirty, monkeypatch, job):
    monkeypatch.setattr(maintenance, "utc_now", cache(maintenance.utc_now))
    rewritten, patched = (
        seeded_store(spark, None, dirty.path, BLOCKS, TRANSFERS) for _ in range(2)
    )
    with patched.transaction() as transaction:
        transaction.replace_all(patched.seeds)
    assert_rows_equal(
        job(spark, dirty.path, patched.root),
        collect_rows(job(spark, dirty.path, rewritten.root)),
    )
    for table in (BLOCKS, TRANSFERS):
        assert_rows_equal(patched.read(table), collect_rows(rewritten.read(table)))


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, dirty, job):
    store = Store(spark)
    for _ in range(2):
        job(spark, dirty.path, store.root)
    assert (
        store.snapshot().version == 2
    ), "each run is one commit, however many tables it changes"
    for table in (BLOCKS, TRANSFERS):
        assert_rows_equal(
            store.snapshot(2).read(table), collect_rows(store.snapshot(1).read(table))
        )


def test_empty_batch_leaves_transfers_unchanged(spark, dirty, tmp_path):
    store = Store(spark)
    existing_rows = dirty.rows("stored_transfers")
    maintenance.upsert_transfers(
        spark, Dataset.create(tmp_path, stored_transfers=existing_rows).path, store.root
    )
    assert_rows_equal(store.read(TRANSFERS), existing_rows)


def test_records_verdict_for_each_correction(spark, tmp_path):
    blocks = [stored_block(n, n) for n in range(1, 5)]
    unused_key = {"hash": word("free"), "number": 9}
    cases = [
        ("superseded", {"block_id": 1}),
        ("updated", {"block_id": 1} | unused_key),
        ("invalid", {"block_id": 1, "hash": word("long") + "0"}),
        ("invalid", {"block_id": 1, "block_time": None}),
        ("unmatched", {"block_id": 7}),
        ("refused", {"block_id": 2} | unused_key),
        ("refused", {"block_id": 3}),
    ]
    edits = [
        blocks[0] | {"edit_id": i, "op": "update", "requested_at": START} | overrides
        for i, (_, overrides) in enumerate(cases)
    ]
    store = Store(spark)
    maintenance.apply_block_corrections(
        spark,
        Dataset.create(tmp_path, stored_blocks=blocks, block_edits=edits).path,
        store.root,
    )
    assert [
        row.verdict
        for row in sorted(store.read(maintenance.CORRECTION_VERDICTS).collect())
    ] == [verdict for verdict, _ in cases]
    assert_rows_equal(store.read(BLOCKS), [blocks[0] | unused_key, *blocks[1:]])


def test_migration_backfills_missing_columns_preserves_nulls_and_is_idempotent(
    spark, tmp_path
):
    legacy_block = stored_block(1, 1) | {"status": "FINALIZED"}
    current_block = stored_block(2, 2) | {"status": None}
    data = Dataset.create(
        tmp_path,
        stored_blocks=[legacy_block],
        stored_transfers=[transfer := stored_transfer(1, "x", "y")],
    )
    for table, column in (
        ("stored_blocks", "status"),
        ("stored_transfers", "token_address"),
    ):
        (file,) = (tmp_path / f"{table}.parquet").iterdir()
        pq.write_table(pq.read_table(file).drop_columns(column), file)
    data.land(stored_blocks=[current_block])
    migrated_transfer = transfer | {"token_address": "", "reorg_detected_at": None}
    for backfilled_count in (1, 0):
        assert set(
            maintenance.migrate_tables(spark, data.path, data.path).collect()
        ) == {
            ("blocks", 1, "PENDING", 1, backfilled_count),
            ("blocks", 1, None, 1, 0),
            ("transfers", 1, "", 1, backfilled_count),
        }
        assert_rows_equal(
            read_table(spark, data.path, "stored_blocks"),
            [legacy_block | {"status": "PENDING"}, current_block],
        )
        assert_rows_equal(
            read_table(spark, data.path, "stored_transfers"), [migrated_transfer]
        )
    store = Store(spark, data.path)
    assert store.snapshot(2).folders == store.snapshot(1).folders
