"""Test ingestion from a node into the store, using a fake node that stubs the HTTP transport."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError

from chainlake.plans import indexing, ingestion
from chainlake.sources import node
from chainlake.sources.node import Nodes
from chainlake.streaming.fetcher import fetch_from_nodes
from tests import models
from tests.dirty_data import header, transfer_log, word
from tests.support import Dataset, assert_rows_equal

SETTINGS = {
    "chain_id": 1,
    "chain_name": "test",
    "start_block": 1,
    "ingestion_depth": 0,
    "safe_depth": 50,
}


def fake_nodes(
    chain: list[dict], errors: dict | None = None, fail_once_in: Path | None = None
) -> Nodes:
    """Build a fake node with one transfer per block. `errors` maps heights to persistent log request error messages."""
    blocks = {
        block["number"]: (block, transfer_log(0, block, block["hash"]))
        for block in chain
    }

    def transport(url: str, body: str) -> str:
        request = json.loads(body)
        if request["method"] == "eth_blockNumber":
            if fail_once_in and not (fail_once_in / "failed").exists():
                (fail_once_in / "failed").touch()
                return "<html>504</html>"
            return json.dumps({"result": hex(max(blocks))})
        block_param = request["params"][0]
        height = int(
            block_param if isinstance(block_param, str) else block_param["fromBlock"],
            16,
        )
        if height not in blocks:
            return json.dumps({"result": None})
        block, log = blocks[height]
        if request["method"] == "eth_getBlockByNumber":
            result = {
                "number": block_param,
                "hash": block["hash"],
                "parentHash": block["parent_hash"],
                "timestamp": "0x1",
            }
            return json.dumps({"result": result})
        if height in (errors or {}):
            return json.dumps({"error": {"message": errors[height]}})
        position = {
            "blockNumber": block_param["toBlock"],
            "blockHash": block.get("logs_of", block["hash"]),
            "logIndex": "0x0",
        }
        payload = {"transactionHash": log["tx_hash"]} | {
            name: log[name] for name in ("address", "topics", "data")
        }
        return json.dumps({"result": [position | payload]})

    return Nodes(
        {1: "http://node.invalid"},
        connections=2,
        first_pause_seconds=0,
        transport=transport,
    )


def test_fetches_and_indexes_fork_deeper_than_lookback_window(spark, tmp_path):
    dataset = Dataset(tmp_path)
    dataset.land(chain_settings=[SETTINGS])
    original = [header(0, n) for n in range(1, 25)]
    fork = original[:3] + [
        header(0, n, "b", "a" if n == 4 else "b") for n in range(4, 27)
    ]
    for chain in (original, fork):
        tips_df = fetch_from_nodes(
            spark, dataset.path, fake_nodes(chain, fail_once_in=tmp_path)
        )
        assert tips_df.collect() == [(1, len(chain))]
        transfers_df = indexing.index_resume_transfers(
            spark, dataset.path, store_dir=dataset.path
        )
    expected = [
        {"tx_hash": word("tx", block["hash"]), "is_canonical": block in fork}
        for block in original + fork[3:]
    ]
    assert_rows_equal(transfers_df.select("tx_hash", "is_canonical"), expected)


def test_contiguous_seqs_in_height_order_yield_one_alert_per_fork(spark, tmp_path):
    dataset = Dataset.create(tmp_path, chain_settings=[SETTINGS])
    original = [header(0, n) for n in range(1, 13)]
    for chain in (
        original,
        original[:3]
        + [header(0, n, "b", "a" if n == 4 else "b") for n in range(4, 14)],
    ):
        fetch_from_nodes(spark, dataset.path, fake_nodes(chain))
    fetched_headers = models.deduplicate_and_sort(dataset.rows("raw_blocks"))
    assert [row["seq"] for row in fetched_headers] == list(
        range(1, len(fetched_headers) + 1)
    )
    assert [row["number"] for row in fetched_headers[:12]] == list(range(1, 13))
    assert [
        alert["number"] for alert in models.replacement_alerts(fetched_headers)
    ] == [4]


def test_header_is_written_only_with_matching_logs(spark, tmp_path):
    dataset = Dataset.create(tmp_path, chain_settings=[SETTINGS])
    chain = [header(0, n) for n in (1, 2, 3)] + [
        header(0, 4) | {"logs_of": word("rival")}
    ]
    fetch_from_nodes(
        spark,
        dataset.path,
        fake_nodes(chain, errors={2: "status 429", 3: "state was pruned"}),
    )
    assert [row["number"] for row in dataset.rows("raw_blocks")] == [1]
    refetch_df = ingestion.rpc_refetch_list(spark, dataset.path).select(
        "asked_number", "try_count", "last_reason"
    )
    assert sorted(refetch_df.collect()) == [(2, 5, "retryable"), (3, 1, "fatal")]


def test_post_handles_success_http_error_and_connection_reset(monkeypatch):
    outcomes = iter(
        [
            io.BytesIO(b"{}"),
            HTTPError("", 429, "Too Many Requests", {}, None),
            ConnectionResetError(),
        ]
    )

    def fake_urlopen(request, timeout):
        if isinstance(outcome := next(outcomes), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(node, "urlopen", fake_urlopen)
    bodies = [node.post("http://node.invalid", "{}") for _ in range(3)]
    assert bodies == ["{}", '{"error": {"message": "429 Too Many Requests"}}', None]
