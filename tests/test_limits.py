"""Tests for boundary conditions not covered by the sample or generated datasets."""

from chainlake.plans import audits, reorgs
from tests.dirty_data import header, transfer_log
from tests.support import Dataset


def forked_chain(chain_id: int, ancestor: int, length: int) -> list[dict]:
    """Build headers for the ancestor and `length` descendants, then for a fork one block longer, listed tip first."""
    heights = range(ancestor + 1, ancestor + length + 1)
    blocks = [(n, "a", "a") for n in (ancestor, *heights)]
    blocks += [
        (n, "b", "a" if n == ancestor + 1 else "b") for n in (heights.stop, *heights)
    ]
    return [
        header(chain_id * 10_000 + i, *block, chain_id=chain_id)
        for i, block in enumerate(blocks)
    ]


def test_reorg_depths_at_alert_threshold_and_search_limit(spark, tmp_path):
    # The long forks cross the partition boundary at height 8,192.
    headers = [
        row
        for length in (2, 3, 1000, 1001)
        for row in forked_chain(length, 7_500, length)
    ]
    result = reorgs.reorg_depth_alerts(
        spark, Dataset.create(tmp_path, raw_blocks=headers).path
    )
    assert sorted(
        result.select("chain_id", "ancestor", "depth", "is_deep").collect()
    ) == [
        (2, 7_500, 3, False),
        (3, 7_500, 4, True),
        (1000, 7_500, 1001, True),
        (1001, None, None, None),
    ]


def test_parent_link_traversal_has_no_depth_limit(spark, tmp_path, small_tasks):
    data = Dataset.create(tmp_path, raw_blocks=forked_chain(1, 0, 1500))
    states = (
        reorgs.canonical_chain_from_links(spark, data.path).groupBy("state").count()
    )
    assert dict(states.collect()) == {"canonical": 1502, "orphaned": 1500}
    branches = reorgs.fork_branches(spark, data.path).select(
        "root_number", "block_count", "length", "leaf_count"
    )
    assert branches.collect() == [(1, 1500, 1500, 1)]


def test_detects_log_index_gaps_at_bitmap_boundaries(spark, tmp_path):
    gaps = (0, 62, 63, 64, 65, 127, 128)
    log_keys = [
        (gap, index) for gap in (*gaps, 999) for index in range(192) if index != gap
    ]
    log_keys += [(1000, index) for index in (*range(64), 200)]
    logs = [
        transfer_log(seq, header(0, number), 0, index)
        for seq, (number, index) in enumerate(log_keys)
    ]
    result = audits.audit_partial_logs(
        spark, Dataset.create(tmp_path, raw_logs=logs).path
    )
    actual = sorted(
        result.select("block_number", "first_missing", "missing_count").collect()
    )
    assert actual == [*((gap, gap, 1) for gap in gaps), (1000, 64, 136)]
