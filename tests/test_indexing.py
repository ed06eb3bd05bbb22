"""Tests that indexing jobs match a sequential, block-by-block reference indexer."""

import pytest

from chainlake.plans import audits, indexing, reads, reorgs
from chainlake.plans.ingestion import QUARANTINED_LOGS
from chainlake.sources.store import BLOCKS, TRANSFERS, Store
from chainlake.sources.tables import seeded_store
from chainlake.sql_specs import load_specs
from tests import models
from tests.answers import make_logs_response
from tests.dirty_data import header, stored_block, stored_transfer, transfer_log, word
from tests.support import Dataset, assert_rows_equal, collect_rows

INDEX_JOBS = [
    indexing.index_backfill_blocks,
    indexing.index_resume_blocks,
    indexing.index_resume_transfers,
]


def index_model(dataset: Dataset, database: models.Database) -> models.Database:
    return models.index(
        database,
        *(dataset.rows(name) for name in ("chain_settings", "raw_blocks", "raw_logs")),
    )


def stored_model(dataset: Dataset) -> models.Database:
    return models.Database(
        dataset.rows("stored_blocks"), dataset.rows("stored_transfers")
    )


def block_states(database: models.Database) -> list[dict]:
    return [
        row | {"is_processed": row["processed_at"] is not None}
        for row in database.blocks.values()
    ]


def settings(chain_id: int = 1, **values) -> dict:
    return {
        "chain_id": chain_id,
        "chain_name": "test",
        "start_block": 1,
        "ingestion_depth": 0,
        "safe_depth": 2,
    } | values


def test_resume_blocks_matches_reference(spark, dataset):
    expected = index_model(dataset, stored_model(dataset))
    assert_rows_equal(
        indexing.index_resume_blocks(spark, dataset.path), block_states(expected)
    )


def test_resume_transfers_matches_reference(spark, dataset):
    expected = index_model(dataset, stored_model(dataset))
    assert_rows_equal(
        indexing.index_resume_transfers(spark, dataset.path),
        expected.transfers.values(),
    )


def test_incremental_runs_match_reference(spark, dirty, tmp_path):
    tables = {
        name: dirty.rows(name)
        for name in ("chain_settings", "stored_blocks", "stored_transfers", "raw_logs")
    }
    data = Dataset.create(tmp_path, **tables)
    store = Store(spark)
    expected = stored_model(dirty)
    headers = models.deduplicate_and_sort(dirty.rows("raw_blocks"))
    for batch in range(3):
        data.land(
            raw_blocks=headers[
                batch * len(headers) // 3 : (batch + 1) * len(headers) // 3
            ]
        )
        index_model(data, expected)
        assert_rows_equal(
            indexing.index_resume_transfers(spark, data.path, store.root),
            expected.transfers.values(),
        )
    blocks = store.read(BLOCKS)
    states = blocks.selectExpr(
        "chain_id",
        "number",
        "hash",
        "is_canonical",
        "processed_at IS NOT NULL AS is_processed",
        "status",
    )
    assert_rows_equal(states, block_states(expected))
    assert blocks.select("id").distinct().count() == len(expected.blocks)


@pytest.mark.parametrize("job", INDEX_JOBS)
def test_index_jobs_are_idempotent(spark, sample, job):
    store = Store(spark)
    for _ in range(2):
        job(spark, sample.path, store.root)
    for table in (BLOCKS, TRANSFERS, QUARANTINED_LOGS):
        assert_rows_equal(
            store.snapshot(2).read(table), collect_rows(store.snapshot(1).read(table))
        )


def test_reorg_is_rolled_back_timestamped_and_reported(spark, tmp_path):
    canonical_headers = [
        header(n, n, "b" if n > 2 else "a", "b" if n > 3 else "a") for n in range(1, 9)
    ]
    data = Dataset.create(
        tmp_path,
        chain_settings=[settings()],
        stored_blocks=[stored_block(n, n) for n in range(1, 6)],
        stored_transfers=[
            stored_transfer(tx, "x", "y", block_number=4)
            for tx in ("lost", "mined again")
        ],
        raw_blocks=canonical_headers,
        raw_logs=[transfer_log(1, canonical_headers[6], "mined again", value=99)],
    )
    store = Store(spark)
    indexing.index_resume_transfers(spark, data.path, store.root)

    report = store.read(indexing.RUN_REPORTS).first()
    assert (
        report.outcome,
        report.ancestor,
        report.reorg_depth,
        report.is_deep_reorg,
    ) == ("caught_up", 2, 4, True)
    assert (
        report.last_good_height,
        report.blocks_indexed,
        report.final_up_to,
        report.lag,
    ) == (8, 6, 6, 0)
    orphaned_blocks = store.read(BLOCKS).filter(
        "NOT is_canonical AND reorg_detected_at IS NOT NULL"
    )
    assert_rows_equal(
        orphaned_blocks.select("hash"), [{"hash": word(n, "a")} for n in (3, 4, 5)]
    )
    transfers = {row.tx_hash: row for row in store.read(TRANSFERS).collect()}
    assert (
        transfers[word("tx", "lost")].reorg_detected_at
        == orphaned_blocks.first().reorg_detected_at
    )
    remined_transfer = transfers[word("tx", "mined again")]
    assert (
        remined_transfer.is_canonical,
        remined_transfer.reorg_detected_at,
        remined_transfer.block_number,
        remined_transfer.value,
    ) == (True, None, 4, "1")


def test_blocks_only_run_rejects_store_with_transfers(spark, dirty):
    store = seeded_store(spark, None, dirty.path, TRANSFERS)
    with store.transaction() as transaction:
        transaction.replace_all(store.seeds)
    with pytest.raises(ValueError, match="has transfers"):
        indexing.index_resume_blocks(spark, dirty.path, store.root)


def test_blocks_only_run_rejects_directory_with_landed_transfers(spark, tmp_path):
    data = Dataset.create(
        tmp_path,
        chain_settings=[settings()],
        stored_blocks=[stored_block(n, n) for n in (1, 2)],
        stored_transfers=[stored_transfer("lost", "x", "y", block_number=2)],
        raw_blocks=[
            header(n, n, "b" if n > 1 else "a", "b" if n > 2 else "a")
            for n in range(1, 9)
        ],
    )
    with pytest.raises(ValueError, match="has transfers"):
        indexing.index_resume_blocks(spark, data.path, store_dir=data.path)
    assert reads.final_transfers(spark, data.path).isEmpty()


def test_run_stopped_by_hash_conflict_immediately_retracts_higher_blocks(
    spark, tmp_path
):
    data = Dataset.create(
        tmp_path,
        chain_settings=[settings()],
        stored_blocks=[stored_block(1, 1), stored_block(3, 3) | {"processed_at": None}],
        stored_transfers=[stored_transfer("half done", "x", "y", block_number=3)],
        raw_blocks=[header(1, 1), header(2, 2), header(3, 3, "b"), header(4, 9)],
    )
    store = Store(spark)
    for _ in range(2):
        assert (
            indexing.index_resume_transfers(spark, data.path, store.root)
            .first()
            .is_canonical
            is False
        )
    states = store.snapshot(1).read(BLOCKS).select("number", "is_canonical", "status")
    assert sorted(states.collect()) == [
        (1, True, "FINALIZED"),
        (2, True, "FINALIZED"),
        (3, False, "PENDING"),
    ]
    for table in (BLOCKS, TRANSFERS):
        assert_rows_equal(
            store.snapshot(2).read(table), collect_rows(store.snapshot(1).read(table))
        )


def test_logs_all_alerts_regardless_of_chain_count(spark, tmp_path, caplog):
    chain_ids = range(4200)
    headers_with_gaps = [
        header(2 * chain_id + n, n, chain_id=chain_id)
        for chain_id in chain_ids
        for n in (1, 4)
    ]
    data = Dataset.create(
        tmp_path,
        chain_settings=list(map(settings, chain_ids)),
        raw_blocks=headers_with_gaps,
    )
    indexing.index_resume_blocks(spark, data.path)
    assert sum(
        "indexing stopped after height 1" in message for message in caplog.messages
    ) == len(chain_ids)


def test_backfill_counts_transfers_for_blocks_indexed_by_another_job(spark, tmp_path):
    headers = [header(n, n) for n in (1, 2)]
    logs = [transfer_log(i, headers[0], i, i) for i in range(3)]
    data = Dataset.create(
        tmp_path, chain_settings=[settings()], raw_blocks=headers, raw_logs=logs
    )
    indexing.index_backfill_transfers(spark, data.path, data.path)
    counts = indexing.index_backfill_blocks(spark, data.path, data.path).select(
        "number", "transfer_count"
    )
    assert dict(counts.collect()) == {1: 3, 2: 0}


def test_resync_matches_reference_and_is_idempotent(spark, dataset):
    database = stored_model(dataset)
    store = Store(spark)
    changes = models.resync(
        database, dataset.rows("raw_blocks"), dataset.rows("raw_logs")
    )
    assert {"corrected", "retracted"} <= {
        row["action"] for row in changes
    }, "the data should need repairs"
    assert_rows_equal(indexing.resync_store(spark, dataset.path, store.root), changes)
    assert_rows_equal(
        store.read(TRANSFERS).drop("reorg_detected_at"), database.transfers.values()
    )
    assert_rows_equal(
        store.read(BLOCKS).select("chain_id", "number", "hash", "is_canonical"),
        database.blocks.values(),
    )
    assert indexing.resync_store(spark, dataset.path, store.root).isEmpty()
    assert_rows_equal(
        store.snapshot(2).read(BLOCKS), collect_rows(store.snapshot(1).read(BLOCKS))
    )


def test_resync_reports_unsynced_ranges_and_marks_only_complete_blocks_processed(
    spark, tmp_path
):
    headers = {n: header(n, n) for n in (1, 2, 3, 4, 6, 7)}
    data = Dataset.create(
        tmp_path,
        stored_blocks=[
            stored_block(1, 1, "lost") | {"status": "FINALIZED"},
            stored_block(2, 9),
        ],
        raw_blocks=list(headers.values()),
        raw_logs=[
            transfer_log(1, headers[2], "whole"),
            transfer_log(2, headers[3], "after a hole", log_index=1),
        ],
        rpc_responses=[make_logs_response(1, 1)],
    )
    store = Store(spark)
    assert [
        row.action
        for row in indexing.resync_store(spark, data.path, store.root).collect()
    ] == ["inserted"] * 2
    assert sorted(store.read(indexing.UNSYNCED_RANGES).collect()) == [
        (1, 4, 5, 2),
        (1, 7, 9, 3),
    ]
    unprocessed = {
        row.number
        for row in store.read(BLOCKS).filter("processed_at IS NULL").collect()
    }
    assert unprocessed == {
        3,
        6,
    }, "neither 1 nor 6 has a log, but only 1 is known to be empty"
    assert [
        row.id
        for row in store.read(BLOCKS).filter("reorg_detected_at IS NOT NULL").collect()
    ] == [1]


def test_ancestor_search_allows_at_most_1000_mismatches(spark, tmp_path):
    headers, blocks = [], []
    for mismatches in (1000, 1001):
        for n in range(1, mismatches + 3):
            headers.append(
                header(
                    len(headers),
                    n,
                    "b" if n > 1 else "a",
                    "b" if n > 2 else "a",
                    chain_id=mismatches,
                )
            )
        blocks += [
            stored_block(mismatches * 10_000 + n, n, chain_id=mismatches)
            for n in range(1, mismatches + 2)
        ]
    data = Dataset.create(
        tmp_path,
        chain_settings=[settings(1000), settings(1001)],
        raw_blocks=headers,
        stored_blocks=blocks,
    )
    store = Store(spark)
    result = indexing.index_resume_blocks(spark, data.path, store.root)

    assert_rows_equal(
        result.filter("NOT is_canonical").groupBy("chain_id").count(),
        [{"chain_id": 1000, "count": 1000}],
    )
    reports = store.read(indexing.RUN_REPORTS).select(
        "chain_id", "outcome", "ancestor_search"
    )
    assert sorted(reports.collect()) == [
        (1000, "caught_up", "found"),
        (1001, "ancestor_not_found", "too_deep"),
    ]
    searches = reorgs.reorg_common_ancestor(spark, data.path).select(
        "chain_id", "outcome", "heights_to_roll_back"
    )
    assert sorted(searches.collect()) == [
        (1000, "found", 1000),
        (1001, "too_deep", None),
    ]


def test_ancestor_search_is_case_insensitive(spark, tmp_path):
    uppercase_hash_block = stored_block(1, 1) | {"hash": word(1, "a").upper()}
    data = Dataset.create(
        tmp_path, stored_blocks=[uppercase_hash_block], raw_blocks=[header(1, 1)]
    )
    assert reorgs.reorg_common_ancestor(spark, data.path).collect() == [
        (1, 1, "found", 1, word(1, "a"), 0)
    ]


def test_early_stop_reports_last_good_height(spark, tmp_path):
    with_gaps = [header(n, n) for n in (1, 2, 3, 5, 20)]
    with_bad_parent = [
        header(100 + n, n, parent_branch="b" if n == 3 else "a", chain_id=2)
        for n in range(1, 5)
    ]
    store = Store(spark)
    data = Dataset.create(
        tmp_path,
        chain_settings=[settings(1), settings(2)],
        raw_blocks=with_gaps + with_bad_parent,
    )
    indexing.index_backfill_blocks(spark, data.path, store.root)
    reports = store.read(indexing.RUN_REPORTS).select(
        "chain_id", "outcome", "last_good_height", "is_lagging"
    )
    assert sorted(reports.collect()) == [
        (1, "stopped_early", 3, True),
        (2, "stopped_early", 2, False),
    ]


def test_failure_after_writing_transfers_commits_nothing(spark, sample, monkeypatch):
    def raise_os_error(*args):
        raise OSError("made-up failure")

    monkeypatch.setattr(indexing.indexer, "index_blocks", raise_os_error)
    store = Store(spark)
    with pytest.raises(OSError):
        indexing.index_backfill_transfers(spark, sample.path, store.root)
    assert store.snapshot().version == 0
    assert store.read(TRANSFERS).isEmpty()


def test_recovery_completes_partially_processed_block(spark, tmp_path):
    headers = [header(n, n) for n in (1, 2, 3)]
    data = Dataset.create(
        tmp_path,
        raw_blocks=headers,
        raw_logs=[
            transfer_log(i, headers[1 + i // 2], i, value=2**255) for i in range(3)
        ],
        stored_blocks=[stored_block(1, 1), stored_block(2, 2) | {"processed_at": None}],
        stored_transfers=[stored_transfer(0, "x", "y", 2**255, block_number=2)],
    )
    assert indexing.recover_index(spark, data.path).collect() == [
        (1, 2, 3, 3, 3, str(3 * 2**255))
    ]


def test_skipped_block_is_completed_and_reflected_in_reports(spark, tmp_path):
    data = Dataset.create(
        tmp_path,
        raw_logs=[
            *(transfer_log(i, header(1, 1), i, log_index=i) for i in range(2)),
            transfer_log(3, header(3, 3), 3) | {"data": "corrupted for the test"},
            transfer_log(4, header(4, 4), 4, log_index=7),
        ],
        stored_blocks=[
            *(stored_block(n, n) | {"processed_at": None} for n in range(1, 5)),
            stored_block(5, 5),
        ],
        stored_transfers=[stored_transfer(0, "x", "y")],
    )
    unfinished = {2: "logs_missing", 3: "logs_incomplete", 4: "logs_incomplete"}
    for expected in ({1: "finished"} | unfinished, unfinished):
        outcomes = indexing.finish_half_done_blocks(
            spark, data.path, store_dir=data.path
        )
        assert dict(outcomes.select("id", "outcome").collect()) == expected
    assert {
        row.id for row in audits.redo_list(spark, data.path).collect()
    } == unfinished.keys()
    assert reads.store_status(spark, data.path).first().transfer_count == 2
