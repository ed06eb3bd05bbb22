"""Tests that rebuilding tables from the journal matches applying its calls sequentially."""

import pytest

from chainlake.operators import journal as folds
from chainlake.plans import journal
from chainlake.sources.scratch import materialize
from chainlake.sources.store import Store
from chainlake.sources.tables import read_table
from tests import models
from tests.dirty_data import START, stored_transfer
from tests.support import Dataset, assert_rows_equal


def test_replay_blocks_matches_reference(spark, dataset):
    expected = models.replay(dataset.rows("store_calls")).blocks.values()
    assert_rows_equal(journal.journal_replay_blocks(spark, dataset.path), expected)


def test_replay_transfers_matches_reference(spark, dataset):
    expected = models.replay(dataset.rows("store_calls")).transfers.values()
    assert_rows_equal(journal.journal_replay_transfers(spark, dataset.path), expected)


@pytest.mark.parametrize("share", [0.5, 0.9])
def test_incremental_replay_matches_full_replay(spark, dirty, share):
    sorted_calls = models.deduplicate_and_sort(dirty.rows("store_calls"))
    calls = read_table(spark, dirty.path, "store_calls")
    is_earlier = calls.seq < sorted_calls[int(share * len(sorted_calls))]["seq"]
    expected = models.replay(sorted_calls)
    earlier = calls.filter(is_earlier)
    later = calls.filter(~is_earlier)
    blocks = materialize(folds.replay_blocks(earlier))
    transfers = materialize(folds.replay_transfers(earlier))
    assert_rows_equal(
        folds.apply_calls_to_blocks(blocks, later), expected.blocks.values()
    )
    assert_rows_equal(
        folds.apply_calls_to_transfers(transfers, later), expected.transfers.values()
    )


def test_replay_handles_repeated_delete_and_reinsert_of_same_key(
    spark, tmp_path, small_tasks
):
    # The save at height 3 matches the existing row at height 9, so the delete above 5 still removes it.
    cycle = [("save_transfer", 9), ("save_transfer", 3), ("delete_above", 5)]
    operations = cycle * 200 + [("save_transfer", 4), *cycle, ("mark_reorged", 3)]
    calls = [
        stored_transfer("same", "a", "b", value=seq)
        | {
            "seq": seq * 100,
            "called_at": START,
            "op": op,
            "height": height,
        }
        for seq, (op, height) in enumerate(operations)
    ]
    result = journal.journal_replay_transfers(
        spark, Dataset.create(tmp_path, store_calls=calls).path
    )
    assert_rows_equal(
        result.select("block_number", "value", "is_canonical"),
        [{"block_number": 4, "value": "600", "is_canonical": False}],
    )


def test_calls_with_missing_arguments_are_quarantined(spark, tmp_path):
    call = {"chain_id": 1, "called_at": START}
    incomplete = call | {"seq": 1, "op": "save_block", "height": 1}
    calls = [
        incomplete,
        incomplete,
        call | {"seq": 2, "op": "mark_reorged"},
        call | {"seq": 3, "op": "vacuum"},
    ]
    store = Store(spark)
    assert journal.journal_replay_blocks(
        spark, Dataset.create(tmp_path, store_calls=calls).path, store.root
    ).isEmpty()
    assert_rows_equal(
        store.read(journal.INCOMPLETE_CALLS).select("seq"), [{"seq": 1}, {"seq": 2}]
    )
