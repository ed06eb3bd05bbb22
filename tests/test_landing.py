"""Tests for landing tables, whether partitioned by this library for partition pruning or in a user-defined layout."""

import re

import pytest

from chainlake.operators import indexer
from chainlake.operators.logs import TRANSFER_SIGNATURE
from chainlake.sources.tables import append_to_table, read_table
from chainlake.sql_specs import load_specs
from chainlake.streaming import landing
from tests.dirty_data import START, header, transfer_log, word
from tests.support import Dataset, get_query_plan, shrink_buckets

SETTINGS = {
    "chain_id": 1,
    "chain_name": "test",
    "start_block": 396,
    "ingestion_depth": 0,
}
REQUEST = {
    "request_id": 1,
    "chain_id": 1,
    "requested_at": START,
    "op": "logs_in_range",
    "number": 41,
    "to_number": 43,
}


@pytest.fixture
def flat(tmp_path, monkeypatch) -> Dataset:
    """Create an unpartitioned dataset of 400 blocks spanning 20 height buckets, each with ten logs (five transfers)."""
    shrink_buckets(monkeypatch, heights=20)
    # Limit the ancestor search depth to a tenth of a bucket, the same ratio as at full scale.
    monkeypatch.setattr(indexer, "MAX_REORG_DEPTH", 2)
    headers = [header(n, n) for n in range(400)]
    logs = [
        transfer_log(10 * n + i, headers[n], (n, i), i)
        for n in range(400)
        for i in range(10)
    ]
    logs[::2] = [log | {"topics": [word("another event")]} for log in logs[::2]]
    return Dataset.create(
        tmp_path / "flat", raw_blocks=headers, raw_logs=logs, read_requests=[REQUEST]
    )


def assert_prunes_by_height_and_event(plan: str) -> None:
    assert re.search(r"PartitionFilters: .*\(height_bucket#\d+L? >= 2\)", plan)
    assert re.search(rf"PushedFilters: .*EqualTo\(topic0,{TRANSFER_SIGNATURE}\)", plan)


def test_log_serving_store_enables_pruning_for_unpartitioned_input(spark, flat):
    assert_prunes_by_height_and_event(
        get_query_plan(landing.log_serving_store(spark, flat.path), "formatted")
    )


def test_append_to_unpartitioned_table_keeps_existing_rows_visible(spark, flat):
    append_to_table(
        read_table(spark, flat.path, "raw_blocks").filter("number < 5"),
        flat.path,
        "raw_blocks",
    )
    assert read_table(spark, flat.path, "raw_blocks").count() == 405
