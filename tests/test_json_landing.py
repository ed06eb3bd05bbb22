"""Tests for indexing from JSON Lines: typed rows match those from Parquet, and each block is processed atomically."""

import json
import random
from pathlib import Path
from uuid import uuid4

import pytest

from chainlake.plans import ingestion
from chainlake.sources.store import Store
from chainlake.sql_specs import load_specs
from chainlake.streaming import json_landing
from chainlake.streaming.json_landing import (
    RESPONSE_BLOCKS,
    RESPONSE_TRANSFERS,
    index_json_landing,
)
from tests.answers import make_header_response, make_logs_response
from tests.dirty_data import header, transfer_log


def land(landing_dir: Path, rows: list[dict | str]) -> None:
    lines = (
        (
            row
            if isinstance(row, str)
            else json.dumps(row, default=lambda ts: ts.isoformat())
        )
        for row in rows
    )
    (landing_dir / "rpc_responses.jsonl").mkdir(exist_ok=True)
    (landing_dir / "rpc_responses.jsonl" / f"{uuid4().hex}.jsonl").write_text(
        "\n".join(lines)
    )


def test_block_transfers_are_indexed_atomically_and_retained_after_reorg(
    spark, tmp_path
):
    chain = {n: header(0, n) for n in range(1, 6)}
    fork_header = header(0, 1, "b")
    store = Store(spark)

    def land_and_index(*responses: dict) -> list[tuple]:
        land(tmp_path, list(responses))
        blocks = index_json_landing(spark, str(tmp_path), store.root).orderBy("number")
        return blocks.select("is_processed", "transfer_count", "value_sum").collect()

    def get_pending_heights() -> dict[int, tuple[str, int]]:
        rows = json_landing.json_redo_list(spark, store.root).collect()
        return {row.number: (row.reason, row.log_answers) for row in rows}

    max_value_log = transfer_log(0, chain[1], "huge", value=2**256 - 1)
    duplicate_log = transfer_log(0, chain[1], "twice", 1, value=2)
    assert land_and_index(
        *(make_header_response(n, block) for n, block in chain.items()),
        make_logs_response(
            11, 1, max_value_log, duplicate_log, duplicate_log | {"data": "0x09"}
        ),
        make_logs_response(
            12,
            2,
            transfer_log(0, chain[2], "good"),
            transfer_log(0, chain[2], "bad", 1) | {"data": "0x1"},
        ),
        make_logs_response(13, 3, transfer_log(0, header(0, 3, "b"), "of a rival")),
        make_logs_response(14, 4),
        make_logs_response(15, 6),
    ) == [
        (True, 2, str(2**256 + 1)),
        (False, 0, "0"),
        (False, 0, "0"),
        (True, 0, "0"),
        (False, 0, "0"),
    ]
    missing_responses = {5: ("logs_missing", 0), 6: ("header_missing", 1)}
    assert (
        get_pending_heights()
        == {2: ("logs_unusable", 1), 3: ("logs_of_other_block", 1)} | missing_responses
    )
    assert land_and_index(
        make_header_response(21, fork_header),
        make_logs_response(22, 2, transfer_log(0, chain[2], "good", value=7)),
        make_logs_response(23, 2, transfer_log(0, chain[2], "good", value=8)),
        make_logs_response(24, 4, transfer_log(0, chain[5], "of another height")),
        make_logs_response(10, 3),
    ) == [
        (False, 0, "0"),
        (True, 1, "7"),
        (False, 0, "0"),
        (False, 0, "0"),
        (False, 0, "0"),
    ]
    still_pending = {
        1: ("logs_of_other_block", 1),
        3: ("logs_of_other_block", 2),
        4: ("logs_unusable", 2),
    }
    assert get_pending_heights() == still_pending | missing_responses
    transfers = store.read(RESPONSE_TRANSFERS).select("block_number", "is_canonical")
    assert sorted(transfers.collect()) == [(1, False), (1, False), (2, True)]
    assert [
        row.hash
        for row in store.read(RESPONSE_BLOCKS).filter("NOT is_canonical").collect()
    ] == [chain[1]["hash"]]


def test_parse_only_ingestion_resumes_and_cannot_share_store_with_index(
    spark, tmp_path
):
    first = header(0, 1)
    second = header(0, 2)
    store = Store(spark)
    land(
        tmp_path,
        [
            make_header_response(1, first),
            make_logs_response(2, 1, transfer_log(0, first, "early")),
            "<html>",
        ],
    )
    assert [
        row.number
        for row in json_landing.ingest_json_blocks(
            spark, str(tmp_path), store.root
        ).collect()
    ] == [1]
    valid = transfer_log(0, second, "good")
    invalid = transfer_log(0, second, "bad", 1) | {"data": "0x1"}
    land(
        tmp_path,
        [
            make_logs_response(2, 1, transfer_log(0, first, "early")),
            "<html>",
            make_logs_response(3, 2, invalid, valid),
        ],
    )
    logs = json_landing.ingest_json_logs(spark, str(tmp_path), store.root)
    assert sorted(logs.select("response_id", "position").collect()) == [(2, 0), (3, 1)]
    assert store.read(ingestion.QUARANTINED_RESPONSES).select(
        "response_id", "reason"
    ).collect() == [(3, "bad_entry")]
    assert store.read(json_landing.QUARANTINED_LINES).collect() == [
        ("<html>", "unreadable")
    ]

    with pytest.raises(ValueError, match="only parsed"):
        index_json_landing(spark, str(tmp_path), store.root)
    with (index_store := Store(spark)).transaction() as transaction:
        transaction.add(
            json_landing.LOG_ARRAYS, index_store.read(json_landing.LOG_ARRAYS)
        )
    with pytest.raises(ValueError, match="holds an index"):
        json_landing.ingest_json_logs(spark, str(tmp_path), index_store.root)
