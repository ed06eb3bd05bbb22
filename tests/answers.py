"""Builders for synthetic `rpc_responses` rows used in tests."""

import json

from tests.dirty_data import START


def answer(
    response_id: int, method: str, body: str | None, requested_number: int | None = None
) -> dict:
    request = {"chain_id": 1, "rpc_method": method, "asked_number": requested_number}
    return request | {"response_id": response_id, "body": body, "received_at": START}


def make_tip_response(response_id: int, tip: int) -> dict:
    return answer(response_id, "eth_blockNumber", json.dumps({"result": hex(tip)}))


def make_header_response(response_id: int, block: dict) -> dict:
    hashes = {"hash": block["hash"], "parentHash": block["parent_hash"]}
    result = hashes | {
        "number": hex(block["number"]),
        "timestamp": hex(block["unix_time"]),
    }
    return answer(
        response_id,
        "eth_getBlockByNumber",
        json.dumps({"result": result}),
        block["number"],
    )


def make_logs_response(response_id: int, block_number: int, *logs: dict) -> dict:
    entries = [
        {
            "blockNumber": hex(log["block_number"]),
            "blockHash": log["block_hash"],
            "logIndex": hex(log["log_index"]),
        }
        | {
            "transactionHash": log["tx_hash"],
            "address": log["address"],
            "topics": log["topics"],
            "data": log["data"],
        }
        for log in logs
    ]
    return answer(
        response_id, "eth_getLogs", json.dumps({"result": entries}), block_number
    )
