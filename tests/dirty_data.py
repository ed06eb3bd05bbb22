"""Small synthetic test tables with frequent key collisions, forks and malformed values.

Ids and heights are distributed so that adjacent values often straddle the jobs' partition boundaries.
"""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta

from chainlake.functions.hexes import ZERO_ADDRESS
from chainlake.operators.logs import TRANSFER_SIGNATURE

# The following hours include a DST gap in the test session's time zone.
START = datetime(2024, 3, 10)


def word(*seed) -> str:
    return "0x" + hashlib.sha256(repr(seed).encode()).hexdigest()


def address(*seed) -> str:
    return word(*seed)[:42]


def header(
    seq: int, number: int, branch="a", parent_branch=None, chain_id: int = 1
) -> dict:
    """Build a raw header row on `branch`. Its parent is on the same branch unless `parent_branch` is given."""
    return {
        "seq": seq,
        "chain_id": chain_id,
        "number": number,
        "hash": word(number, branch),
        "parent_hash": word(
            number - 1, branch if parent_branch is None else parent_branch
        ),
        "unix_time": int(START.replace(tzinfo=UTC).timestamp()) + number % 1000,
        "received_at": START,
    }


def stored_block(
    block_id: int, number: int, branch="a", parent_branch=None, chain_id: int = 1
) -> dict:
    """Build a canonical, processed block row with PENDING status."""
    timestamps = dict.fromkeys(("block_time", "processed_at", "created_at"), START)
    state = {
        "id": block_id,
        "is_canonical": True,
        "reorg_detected_at": None,
        "status": "PENDING",
    }
    return header(0, number, branch, parent_branch, chain_id) | timestamps | state


def finalizer_poll(poll_id: int, tip: int, chain_id: int = 1) -> dict:
    defaults = {"run_id": 1, "polled_at": START, "poller": "finalizer"}
    return defaults | {"poll_id": poll_id, "chain_id": chain_id, "tip": tip}


def transfer_log(
    seq: int,
    block: dict,
    tx,
    log_index: int = 0,
    sender="x",
    receiver="y",
    value: int = 1,
) -> dict:
    address_topics = [
        "0x" + address(account)[2:].zfill(64) for account in (sender, receiver)
    ]
    return {
        "seq": seq,
        "chain_id": block["chain_id"],
        "block_number": block["number"],
        "block_hash": block["hash"],
        "tx_hash": word("tx", tx),
        "log_index": log_index,
        "address": address("token"),
        "topics": [TRANSFER_SIGNATURE, *address_topics],
        "data": f"0x{value:064x}",
        "received_at": START,
    }


def stored_transfer(
    tx, sender, receiver, value=1, token="token", block_number: int = 1
) -> dict:
    return {
        "chain_id": 1,
        "tx_hash": word("tx", tx),
        "log_index": 0,
        "block_number": block_number,
        "token_address": address(token),
        "from_address": address(sender),
        "to_address": address(receiver),
        "value": str(value),
        "is_canonical": True,
    }


def generate_dirty_tables(seed: int, num_chains: int = 48) -> dict[str, list[dict]]:
    return _DirtyDataGenerator(seed, num_chains).tables()


class _DirtyDataGenerator:
    HEIGHTS = 20
    ACCOUNTS = [ZERO_ADDRESS, *(address("account", i) for i in range(9))]
    TOKENS = [address("token", i) for i in range(2)]
    VALUES = [
        0,
        1,
        7,
        2**64,
        10**26 - 1,
        10**26,
        10**38 - 1,
        10**38,
        10**52 - 1,
        10**52,
        2**256 - 1,
        10**78 - 1,
        2**700,
    ]
    MESSAGES = [
        None,
        "",
        "i/o timeout",
        "Timeout",
        "code 14290",
        "no  response",
        "header not found\nagain",
        "größer",
    ]

    def __init__(self, seed: int, num_chains: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.bases = {
            chain: self.pick([0, 0, 9_990, 2**14 - 10, 2**33 - 7])
            for chain in range(1, num_chains + 1)
        }

    def tables(self) -> dict[str, list[dict]]:
        headers = self.numbered([self.headers(chain) for chain in self.bases], "seq")
        blocks = self.numbered(
            [self.blocks(chain, headers) for chain in self.bases], "id"
        )
        logs = self.numbered([self.logs(block) for block in headers], "seq")
        transfers = self.transfers(logs)
        return {
            "chain_settings": [
                self.settings(chain) for chain in self.bases if not self.chance(0.08)
            ],
            "watched_addresses": self.watch_list(),
            "raw_blocks": self.with_copies(headers),
            "raw_logs": self.with_copies([self.damaged(log) for log in logs]),
            "rpc_responses": self.with_copies(
                self.many(400, self.response, "response_id")
            ),
            "stored_blocks": blocks,
            "stored_transfers": transfers,
            "store_calls": self.with_copies(self.many(2500, self.call, "seq")),
            "tip_polls": self.with_copies(self.many(900, self.poll, "poll_id")),
            "run_events": self.with_copies(self.many(2500, self.event, "event_id")),
            "read_requests": self.many(
                700,
                lambda _: self.request(self.pick(blocks), self.pick(transfers)),
                "request_id",
            ),
            "block_edits": self.many(
                500, lambda _: self.edit(self.pick(blocks[::3])), "edit_id"
            ),
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def mostly(self, default, *edge_cases):
        return self.pick(edge_cases) if self.chance(0.08) else default

    def any_case(self, text: str) -> str:
        return text[:2] + text[2:].upper() if self.chance(0.2) else text

    def height(self, chain: int, spread: int = HEIGHTS) -> int:
        return (
            self.bases[chain]
            + (self.HEIGHTS - spread) // 2
            + self.random.randrange(spread)
        )

    def time(self) -> datetime:
        days = self.mostly(0, 1, 3, 9)
        return START + timedelta(
            days=days,
            minutes=self.random.randrange(0, 300, 5),
            microseconds=self.mostly(0, 1, 60_000_000),
        )

    def numbered(self, sequences: list[list[dict]], id_col: str) -> list[dict]:
        """Interleave the sequences, preserving each one's order, and assign increasing ids with small and large gaps."""
        iterators = [
            rows for sequence in sequences for rows in [iter(sequence)] * len(sequence)
        ]
        self.random.shuffle(iterators)
        merged, row_id = [], 0
        for rows in iterators:
            row_id += self.pick([1, 1, 2, 700])
            merged.append(next(rows) | {id_col: row_id})
        return merged

    def many(self, count: int, make_row, id_col: str) -> list[dict]:
        """Generate `count` rows, skewed so that about a third belong to the first chain."""
        chains = [
            1 if self.chance(1 / 3) else self.pick(list(self.bases))
            for _ in range(count)
        ]
        return self.numbered(
            [[{"chain_id": chain} | make_row(chain) for chain in chains]], id_col
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def settings(self, chain: int) -> dict:
        return {
            "chain_id": chain,
            "chain_name": f"chain {chain}",
            "start_block": self.mostly(self.bases[chain] + self.pick([0, 1, 5]), None),
            "ingestion_depth": self.mostly(self.pick([0, 1, 3]), None, 40),
            "safe_depth": self.mostly(self.pick([0, 2, 5]), None, 40),
        }

    def watch_list(self) -> list[dict]:
        reasons = ["deposit", "deposit", "deposit", "flagged", "Deposit", None]
        return [
            {"address": self.any_case(account), "reason": reason}
            for account, reason in [*zip(self.ACCOUNTS[1:], reasons)] * 2
        ]

    def headers(self, chain: int) -> list[dict]:
        base, branches, rows = self.bases[chain], {}, []
        number, branch = base, "a"
        while number < base + self.HEIGHTS:
            branches[number] = branch
            if not self.chance(0.01):
                rows.append(
                    header(0, number, branch, branches.get(number - 1, "a"), chain)
                )
            if self.chance(0.03):
                rows.append(
                    header(
                        0, self.height(chain), self.pick("abc"), self.pick("abc"), chain
                    )
                )
            if self.chance(0.12):
                number = max(base, number - self.random.randrange(6))
                branch = self.pick("abc")
            else:
                number += 1
        return [
            row
            | {name: self.any_case(row[name]) for name in ("hash", "parent_hash")}
            | {"received_at": self.time()}
            for row in rows[: self.mostly(len(rows), 5, 13)]
        ]

    def blocks(self, chain: int, headers: list[dict]) -> list[dict]:
        """Generate the blocks stored by a stopped indexer, often on an orphaned branch and with some corrupt values."""
        chain_headers = [row for row in headers if row["chain_id"] == chain]
        blocks_by_key = {}
        for row in chain_headers[: self.random.randrange(len(chain_headers))]:
            for block in blocks_by_key.values():
                if block["number"] >= row["number"]:
                    block |= {
                        "is_canonical": self.mostly(False, True, None),
                        "reorg_detected_at": self.time(),
                    }
            blocks_by_key[row["number"], row["hash"].lower()] = row | {
                "hash": row["hash"].lower(),
                "parent_hash": row["parent_hash"].lower(),
                "block_time": self.time(),
                "processed_at": self.mostly(self.time(), None),
                "created_at": self.mostly(self.time(), None),
                "is_canonical": True,
                "status": self.mostly(
                    self.pick(["PENDING", "FINALIZED"]), None, "pending"
                ),
            }
        blocks = list(blocks_by_key.values())
        for block in blocks[len(blocks) - self.pick([0, 0, 1, 4]) :]:
            block |= self.pick(
                [
                    {"hash": word("lost", block["hash"])},
                    {"hash": word("lost", block["hash"])},
                    {"processed_at": None},
                ]
            )
        return blocks

    def logs(self, block: dict) -> list[dict]:
        def make_log(index: int) -> dict:
            value = self.pick(self.VALUES)
            address_topics = [
                "0x" + self.mostly("0", "f") * 24 + self.pick(self.ACCOUNTS)[2:]
                for _ in range(2)
            ]
            num_bytes = max((value.bit_length() + 7) // 8, self.pick([0, 32]))
            return transfer_log(0, block, 0) | {
                "block_number": self.mostly(block["number"], block["number"] + 1),
                "tx_hash": self.any_case(word("tx", self.random.randrange(12))),
                "log_index": self.mostly(index, -1, 63, 64, 2**14, 2**31 - 1),
                "address": self.any_case(self.pick(self.TOKENS)),
                "topics": [
                    self.any_case(topic)
                    for topic in (TRANSFER_SIGNATURE, *address_topics)
                ],
                "data": self.any_case("0x" + value.to_bytes(num_bytes).hex()),
                "received_at": self.time(),
            }

        return [make_log(index) for index in range(self.random.randrange(4))]

    def broken(self, text: str) -> str | None:
        """Return a deliberately corrupted version of a hex string, or None."""
        variants = [
            text[:-1],
            text + "0",
            text[:-1] + "g",
            text[:-1] + "\n",
            text[:-2] + "é",
            text + "\n",
            " " + text,
        ]
        return self.pick([None, "", "0X" + text[2:], *variants])

    def damaged(self, log: dict) -> dict:
        if not self.chance(0.2):
            return log
        topics = log["topics"]
        column = self.pick(["block_hash", "tx_hash", "address", "data"])
        topic_variants = [
            None,
            [],
            topics[:1],
            topics[:2],
            topics + topics[1:2],
            topics * 2,
            topics[::-1],
        ]
        corruptions = [
            {column: self.broken(log[column])},
            {self.pick(["block_number", "log_index"]): None},
            {"topics": self.pick(topic_variants)},
            {
                "topics": [
                    self.broken(topic) if self.chance(0.4) else topic
                    for topic in topics
                ]
            },
        ]
        return log | self.pick(corruptions)

    def transfers(self, logs: list[dict]) -> list[dict]:
        transfers_by_key = {}
        for log in logs:
            value = str(int("0" + log["data"][2:], 16))
            key = {
                "chain_id": log["chain_id"],
                "tx_hash": log["tx_hash"].lower(),
                "log_index": log["log_index"],
            }
            row = key | {
                "block_number": log["block_number"],
                "token_address": self.mostly(log["address"], ""),
                "from_address": "0x" + log["topics"][1][26:],
                "to_address": "0x" + log["topics"][2][26:],
                "value": self.mostly(value, "00" + value, "", "-5", "1e3", "١٢", "5\n"),
                "is_canonical": self.pick([True, True, True, True, False, None]),
                "reorg_detected_at": self.pick([None, self.time()]),
            }
            for log_index in [log["log_index"], *self.mostly([], [9])]:
                transfers_by_key.setdefault(
                    (row["chain_id"], row["tx_hash"], log_index),
                    row | {"log_index": log_index},
                )
        return list(transfers_by_key.values())

    def response(self, chain: int) -> dict:
        def maybe_corrupt(fields: dict):
            name = self.pick(list(fields))
            other_fields = {key: value for key, value in fields.items() if key != name}
            invalid_value = self.pick(
                [self.broken(str(fields[name])), 5, [None], {}, "0x" + "1" * 16]
            )
            variants = [
                fields | {name: invalid_value},
                other_fields,
                None,
                7,
                [],
                json.dumps(fields),
            ]
            return self.pick(variants) if self.chance(0.3) else fields

        entry = {
            "address": self.any_case(self.TOKENS[0]),
            "topics": [self.any_case(word(i)) for i in range(self.random.randrange(4))],
            "data": self.pick(["0x", word("data")]),
            "blockNumber": hex(self.height(chain)),
            "blockHash": word("block"),
            "transactionHash": self.any_case(word("tx")),
            "logIndex": self.pick(["0x0", "0xA", "0xfffffff"]),
        }
        block = {
            "number": hex(self.height(chain)),
            "hash": self.any_case(word(1)),
            "parentHash": word(0),
            "timestamp": "0x65ED1aF0",
        }
        results = {
            "eth_blockNumber": self.mostly(hex(self.height(chain)), "0x", "12", 12, {}),
            "eth_getBlockByNumber": maybe_corrupt(block),
            "eth_getLogs": self.mostly(
                [maybe_corrupt(entry) for _ in range(self.random.randrange(4))],
                entry,
                "0x1",
            ),
        }
        method = self.pick(list(results))
        error = {
            "code": self.mostly(-32005, None, "7", 1.5),
            "message": self.pick(self.MESSAGES),
        }
        edge_cases = [
            {"error": error},
            {
                "error": self.pick([error, json.dumps(error), {}, None]),
                "result": results[method],
            },
            {"result": None},
            {},
        ]
        payload = {"jsonrpc": "2.0"} | (
            self.pick(edge_cases) if self.chance(0.3) else {"result": results[method]}
        )
        body = json.dumps(
            payload, indent=self.pick([None, 1]), sort_keys=self.chance(0.5)
        )
        if self.chance(0.2):
            body = self.pick(
                [
                    None,
                    "",
                    "null",
                    "<html>504</html>",
                    body[:-1],
                    body[:30],
                    body + "}",
                    body + body,
                    f"[{body}]",
                    f" {body}\n",
                    body.replace('"', "'"),
                ]
            )
        return {
            "rpc_method": method,
            "asked_number": self.mostly(self.height(chain), None),
            "body": body,
            "received_at": self.time(),
        }

    def call(self, chain: int) -> dict:
        op_weights = {
            "save_block": 6,
            "save_transfer": 7,
            "mark_processed": 3,
            "mark_reorged": 2,
            "mark_finalized": 2,
            "delete_above": 1.5,
            "vacuum": 0.2,
        }
        op = self.random.choices(list(op_weights), list(op_weights.values()))[0]
        arguments = {"height": self.height(chain, spread=8) + (op == "delete_above")}
        if op == "save_block":
            arguments |= {
                "hash": self.mostly(word(self.pick("ab")), "", word(1) + "0"),
                "parent_hash": word(self.pick("pq")),
                "block_time": self.time(),
            }
        elif op == "save_transfer":
            transfer = stored_transfer(
                self.random.randrange(3),
                self.pick("uv"),
                self.pick("uv"),
                self.mostly(self.pick(self.VALUES), "", "1\n"),
            )
            arguments |= {
                name: transfer[name]
                for name in (
                    "tx_hash",
                    "token_address",
                    "from_address",
                    "to_address",
                    "value",
                )
            }
            arguments["log_index"] = self.pick([0, 1])
        arguments |= self.mostly({}, {self.pick(list(arguments)): None})
        return {"op": op, "called_at": self.time()} | arguments

    def poll(self, chain: int) -> dict:
        poller = self.pick(["startup", "indexer", "finalizer", "finalizer"])
        tip = self.mostly(self.height(chain) + self.pick([0, 10]), None)
        return {
            "run_id": self.pick([1, 2, 3, 4]),
            "polled_at": self.time(),
            "poller": poller,
            "tip": tip,
        }

    def event(self, chain: int) -> dict:
        kind_weights = {
            "processed": 8,
            "rpc_error": 8,
            "rpc_ok": 3,
            "db_error": 1,
            "reorg": 1,
            "start": 0.3,
            "stop": 0.3,
        }
        return {
            "run_id": self.pick([0, 1, 2, 3]),
            "event_time": self.time(),
            "kind": self.random.choices(
                list(kind_weights), list(kind_weights.values())
            )[0],
            "height": self.mostly(self.height(chain), None),
            "operation": self.mostly(self.pick(["get_block", "get_logs"]), None),
            "call_id": self.mostly(self.random.randrange(8), None),
            "duration_s": self.mostly(
                self.pick([0.005, 0.25, 10.0, self.random.expovariate(1)]),
                None,
                float("nan"),
                float("inf"),
                -1.0,
            ),
            "message": self.pick(self.MESSAGES),
            "sql_state": self.pick([None, "23505", "40001", "2", ""]),
        }

    def request(self, block: dict, transfer: dict) -> dict:
        ops = [
            "block_by_id",
            "block_by_hash",
            "block_by_number",
            "list_blocks",
            "transfer_by_key",
            "list_transfers",
            "logs_in_range",
        ]
        op = self.pick(ops)
        chain, requested_hash = (
            (transfer["chain_id"], transfer["tx_hash"])
            if "transfer" in op
            else (
                block["chain_id"],
                block["hash"],
            )
        )
        return {
            "chain_id": self.mostly(chain, 1, 999),
            "requested_at": self.time(),
            "op": op,
            "block_id": self.mostly(block["id"], None, -1),
            "hash": self.mostly(
                self.any_case(requested_hash), None, requested_hash + " "
            ),
            "number": self.mostly(block["number"], None, 0, -(2**63)),
            "to_number": self.mostly(self.height(chain), None, 2**40, 2**63 - 1),
            "log_index": self.mostly(transfer["log_index"], None),
            "page_limit": self.mostly(self.pick([1, 3, 2**31 - 1]), None, 0, -1),
            "page_offset": self.mostly(self.pick([0, 0, 1, 5]), None, -1, 2**31 - 1),
        }

    def edit(self, block: dict) -> dict:
        op_weights = {
            "update": 12,
            "delete_by_id": 1,
            "delete_by_hash": 1,
            "delete_above": 1,
            "rollback_above": 3,
        }
        return {
            "chain_id": self.mostly(block["chain_id"], 1),
            "requested_at": self.time(),
            "op": self.random.choices(list(op_weights), list(op_weights.values()))[0],
            "block_id": self.mostly(block["id"], None, -1),
            "hash": self.mostly(
                self.pick(
                    [
                        block["hash"],
                        word("free"),
                        word(self.bases[block["chain_id"]], "a"),
                    ]
                ),
                None,
                word(1) + "0",
            ),
            "number": self.mostly(
                self.pick([block["number"], self.bases[block["chain_id"]]]),
                None,
                2**63 - 1,
            ),
            "parent_hash": self.mostly(word("parent"), None, word(1) + "0"),
            "block_time": self.mostly(self.time(), None),
        }
