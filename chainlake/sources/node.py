"""JSON-RPC client that calls blockchain nodes from the executors."""

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

GET_TIP = "eth_blockNumber"
GET_BLOCK = "eth_getBlockByNumber"
GET_LOGS = "eth_getLogs"

TIMEOUT_SECONDS = 60


def post(url: str, request: str) -> str | None:
    """POST a request and return the response body, or None if there is none. HTTP errors become JSON-RPC errors."""
    headers = {"Content-Type": "application/json"}
    try:
        with urlopen(
            Request(url, request.encode(), headers), timeout=TIMEOUT_SECONDS
        ) as response:
            return response.read().decode(errors="replace")
    except HTTPError as error:
        return json.dumps({"error": {"message": f"{error.code} {error.reason}"}})
    except (OSError, HTTPException) as error:
        logging.getLogger(__name__).warning("no answer from the node: %s", error)
        return None


def build_request_body(method: str, height: int | None) -> str:
    number = None if height is None else hex(height)
    params_by_method = {
        GET_TIP: [],
        GET_BLOCK: [number, False],
        GET_LOGS: [{"fromBlock": number, "toBlock": number}],
    }
    return json.dumps(
        {
            "jsonrpc": "2.0",
            "id": 1,
            "method": method,
            "params": params_by_method[method],
        }
    )


@dataclass(frozen=True)
class Nodes:
    """RPC client configured with a node URL per chain id, a concurrency limit and an initial retry delay."""

    urls: Mapping[int, str] = field(default_factory=dict)
    connections: int = 8
    first_pause_seconds: float = 0.5
    transport: Callable[[str, str], str | None] = post

    def call(self, calls: DataFrame) -> DataFrame:
        """Execute each call (`chain_id`, `rpc_method`, `asked_number`) once, adding `body` and `received_at`.

        Responses are non-deterministic, so materialize the result before using it.
        """
        schema = "chain_id BIGINT, rpc_method STRING, asked_number BIGINT, body STRING, received_at TIMESTAMP_NTZ"
        repartitioned = calls.select(
            "chain_id", "rpc_method", "asked_number"
        ).repartition(self.connections)
        return repartitioned.mapInArrow(self._answer, schema)

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A response can be several megabytes, so yield each one immediately instead of buffering.
        for batch in batches:
            for i, call in enumerate(batch.to_pylist()):
                body = self.transport(
                    self.urls[call["chain_id"]],
                    build_request_body(call["rpc_method"], call["asked_number"]),
                )
                response_batch = batch.slice(i, 1).append_column(
                    "body", pa.array([body], pa.string())
                )
                yield response_batch.append_column(
                    "received_at", pa.array([datetime.now(UTC)], pa.timestamp("us"))
                )
