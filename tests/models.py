"""Row-by-row reference implementations of the jobs that SQL cannot express. Slow, simple and independent of job code."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache, reduce
from operator import itemgetter, xor

ZERO = "0x" + "0" * 40
# Placeholder for the run timestamp, which tests cannot predict.
NOW = datetime.max

block_key = itemgetter("chain_id", "number", "hash")
transfer_key = itemgetter("chain_id", "tx_hash", "log_index")


def keccak256(message: bytes) -> str:
    """Return the Keccak-256 hex digest of a message shorter than 136 bytes, computed lane by lane."""

    def rotate_left(lane: int, bits: int) -> int:
        return (lane << bits % 64 | lane >> -bits % 64) % 2**64

    padded = int.from_bytes(message + b"\x01", "little") | 1 << 1087
    lanes = {(i % 5, i // 5): padded >> 64 * i & 2**64 - 1 for i in range(25)}
    lfsr = 1
    for _ in range(24):
        parity = [reduce(xor, (lanes[x, y] for y in range(5))) for x in range(5)]
        lanes = {
            (x, y): lane ^ parity[x - 1] ^ rotate_left(parity[x - 4], 1)
            for (x, y), lane in lanes.items()
        }
        permuted, position = dict(lanes), (1, 0)
        for step in range(24):
            target = position[1], (2 * position[0] + 3 * position[1]) % 5
            permuted[target], position = (
                rotate_left(lanes[position], sum(range(step + 2))),
                target,
            )
        lanes = {
            (x, y): lane ^ ~permuted[(x + 1) % 5, y] & permuted[(x + 2) % 5, y]
            for (x, y), lane in permuted.items()
        }
        for bit in (0, 1, 3, 7, 15, 31, 63):
            lanes[0, 0] ^= lfsr % 2 << bit
            lfsr = lfsr * 2 ^ lfsr // 128 * 0x171
    return b"".join(lanes[x, 0].to_bytes(8, "little") for x in range(4)).hex()


@cache
def checksummed(address: str) -> str:
    digest = keccak256(address[2:].encode())
    return "0x" + "".join(
        digit.upper() if nibble >= "8" else digit
        for digit, nibble in zip(address[2:], digest)
    )


SIGNATURE = "0x" + keccak256(b"Transfer(address,address,uint256)")


def deduplicate_and_sort(rows: Iterable[dict]) -> list[dict]:
    """Deduplicate rows by seq and return them in seq order."""
    return sorted({row["seq"]: row for row in rows}.values(), key=itemgetter("seq"))


def normalize_headers(raw_blocks: Iterable[dict]) -> list[dict]:
    return [
        row
        | {name: row[name].lower() for name in ("hash", "parent_hash")}
        | {"block_time": datetime(1970, 1, 1) + timedelta(seconds=row["unix_time"])}
        for row in deduplicate_and_sort(raw_blocks)
    ]


def decode_transfer_logs(raw_logs: Iterable[dict]) -> list[dict]:
    """Decode valid Transfer logs in seq order, with checksummed addresses."""
    hex_quantifiers = ["{64}", "{64}", "{40}", "*", "{64}", "{64}", "{64}"]
    decoded = []
    for log in deduplicate_and_sort(raw_logs):
        fields = [
            log["block_hash"],
            log["tx_hash"],
            log["address"],
            log["data"],
            *(log["topics"] or []),
        ]
        if len(fields) != len(hex_quantifiers) or None in (
            *fields,
            log["block_number"],
            log["log_index"],
        ):
            continue
        block_hash, tx_hash, token, data, signature, sender, receiver = (
            field.lower() for field in fields
        )
        is_hex = all(
            re.fullmatch("0x[0-9a-fA-F]" + quantifier, field)
            for quantifier, field in zip(hex_quantifiers, fields)
        )
        if is_hex and len(data) % 2 == 0 and signature == SIGNATURE:
            decoded_fields = {
                "block_hash": block_hash,
                "tx_hash": tx_hash,
                "token_address": checksummed(token),
                "from_address": checksummed("0x" + sender[-40:]),
                "to_address": checksummed("0x" + receiver[-40:]),
                "value": f"{Decimal(int.from_bytes(bytes.fromhex(data[2:]))):f}",
            }
            decoded.append(log | decoded_fields)
    return decoded


class Database:
    """In-memory model of the blocks and transfers tables, updated one store call at a time."""

    def __init__(self, blocks: Iterable[dict] = (), transfers: Iterable[dict] = ()):
        self.blocks = {block_key(row): dict(row) for row in blocks}
        self.transfers = {transfer_key(row): dict(row) for row in transfers}

    def blocks_of(self, chain_id: int) -> list[dict]:
        return [row for row in self.blocks.values() if row["chain_id"] == chain_id]

    def canonical_hashes(self, chain_id: int, number: int) -> set[str]:
        return {
            row["hash"]
            for row in self.blocks_of(chain_id)
            if row["number"] == number and row["is_canonical"]
        }

    def save_block(self, block: dict, called_at: datetime = NOW) -> None:
        row = self.blocks.setdefault(
            block_key(block),
            block
            | {"created_at": called_at, "processed_at": None, "status": "PENDING"},
        )
        row.update(is_canonical=True, reorg_detected_at=None)

    def save_transfer(self, transfer: dict) -> None:
        self.transfers.setdefault(transfer_key(transfer), dict(transfer)).update(
            is_canonical=True, reorg_detected_at=None
        )

    def mark_processed(
        self, chain_id: int, height: int, called_at: datetime = NOW
    ) -> None:
        for row in self.blocks_of(chain_id):
            if row["number"] == height:
                row["processed_at"] = row["processed_at"] or called_at

    def mark_finalized(
        self, chain_id: int, height: int, called_at: datetime = NOW
    ) -> None:
        for row in self.blocks_of(chain_id):
            if (
                row["number"] <= height
                and row["is_canonical"]
                and row["status"] is not None
            ):
                row["status"] = "FINALIZED"

    def mark_reorged(
        self, chain_id: int, height: int, called_at: datetime = NOW
    ) -> None:
        for table, key in self._above(chain_id, height):
            table[key].update(is_canonical=False, reorg_detected_at=called_at)

    def delete_above(
        self, chain_id: int, height: int, called_at: datetime = NOW
    ) -> None:
        for table, key in self._above(chain_id, height):
            del table[key]

    def _above(self, chain_id: int, height: int) -> list[tuple[dict, tuple]]:
        tables = (self.blocks, "number"), (self.transfers, "block_number")
        return [
            (table, key)
            for table, height_column in tables
            for key, row in table.items()
            if key[0] == chain_id and row[height_column] > height
        ]


def replay(store_calls: Iterable[dict]) -> Database:
    database = Database()
    for call in deduplicate_and_sort(store_calls):
        op, height = call["op"], call["height"]
        if height is None:
            continue
        if op == "save_block":
            if None not in (call["hash"], call["parent_hash"], call["block_time"]):
                database.save_block(call | {"number": height}, call["called_at"])
        elif op == "save_transfer":
            if None not in itemgetter(
                "tx_hash",
                "log_index",
                "token_address",
                "from_address",
                "to_address",
                "value",
            )(call):
                database.save_transfer(call | {"block_number": height})
        elif op in ("mark_processed", "mark_finalized", "mark_reorged", "delete_above"):
            getattr(database, op)(call["chain_id"], height, call["called_at"])
    return database


def height_summary(database: Database) -> list[Counter]:
    counts_by_height = defaultdict(Counter)
    for row in database.blocks.values():
        counts_by_height[row["chain_id"], row["number"]].update(
            block_count=1,
            canonical_blocks=int(row["is_canonical"]),
            processed_blocks=int(row["processed_at"] is not None),
            finalized_blocks=int(row["status"] == "FINALIZED"),
        )
    for row in database.transfers.values():
        counts_by_height[row["chain_id"], row["block_number"]].update(
            transfer_count=1, canonical_transfers=int(row["is_canonical"])
        )
    return [
        Counter(counts, chain_id=chain_id, height=height)
        for (chain_id, height), counts in counts_by_height.items()
    ]


def index(
    database: Database,
    chain_settings: Iterable[dict],
    raw_blocks: Iterable[dict],
    raw_logs: Iterable[dict],
    tips: dict[int, int] | None = None,
) -> Database:
    """Run the indexer once for each configured chain. Without `tips`, a chain's tip is its highest header."""
    headers_by_chain = defaultdict(dict)
    logs_by_block = defaultdict(list)
    for row in normalize_headers(raw_blocks):
        headers_by_chain[row["chain_id"]][row["number"]] = row
    for log in decode_transfer_logs(raw_logs):
        logs_by_block[log["chain_id"], log["block_number"], log["block_hash"]].append(
            log
        )
    for settings in chain_settings:
        chain_id = settings["chain_id"]
        if chain_id not in (tips or headers_by_chain):
            continue
        tip = tips[chain_id] if tips else max(headers_by_chain[chain_id])
        end, finalized_height = (
            tip - (12 if settings[name] is None else settings[name])
            for name in ("ingestion_depth", "safe_depth")
        )
        last_processed = max(
            (
                row["number"]
                for row in database.blocks_of(chain_id)
                if row["is_canonical"] and row["processed_at"]
            ),
            default=0,
        )
        start = last_processed + 1 if last_processed else settings["start_block"]
        if start is not None and start <= end:
            _index_chain(
                database,
                chain_id,
                headers_by_chain[chain_id],
                logs_by_block,
                start,
                end,
            )
        if finalized_height > 0:
            database.mark_finalized(chain_id, finalized_height)
    return database


def _index_chain(
    database: Database,
    chain_id: int,
    headers: dict,
    logs_by_block: dict,
    start: int,
    end: int,
) -> None:
    def has_parent_mismatch(number: int) -> bool:
        parent_hashes = database.canonical_hashes(chain_id, number - 1)
        return (
            bool(parent_hashes) and headers[number]["parent_hash"] not in parent_hashes
        )

    if start in headers and has_parent_mismatch(start):
        for height in range(start - 1, start - 1002, -1):
            stored_hashes = database.canonical_hashes(chain_id, height)
            if height not in headers or not stored_hashes:
                return
            if headers[height]["hash"] in stored_hashes:
                break
        else:
            return
        database.mark_reorged(chain_id, height)
        start = height + 1
    for number in range(start, end + 1):
        if number not in headers:
            return
        if has_parent_mismatch(number):
            database.mark_reorged(chain_id, number - 1)
            return
        database.save_block(headers[number])
        for log in logs_by_block[block_key(headers[number])]:
            database.save_transfer(log)
        database.mark_processed(chain_id, number)


def resync(
    database: Database, raw_blocks: Iterable[dict], raw_logs: Iterable[dict]
) -> list[dict]:
    """Reconcile the database with node data at each height, and return the changed transfers with their action."""
    headers = {
        (row["chain_id"], row["number"]): row for row in normalize_headers(raw_blocks)
    }
    stored_heights = defaultdict(list)
    synced_hashes = {}
    reorged_heights = set()
    for row in database.blocks.values():
        stored_heights[row["chain_id"]].append(row["number"])
    for (chain_id, number), row in headers.items():
        is_confirmed = (
            headers.get((chain_id, number + 1), {}).get("parent_hash") == row["hash"]
        )
        if (
            is_confirmed
            and stored_heights[chain_id]
            and min(stored_heights[chain_id]) <= number <= max(stored_heights[chain_id])
        ):
            synced_hashes[chain_id, number] = row["hash"]
            database.save_block(row)
    for row in database.blocks.values():
        if (
            row["is_canonical"]
            and synced_hashes.get((row["chain_id"], row["number"]), row["hash"])
            != row["hash"]
        ):
            row["is_canonical"] = False
            reorged_heights.add((row["chain_id"], row["number"]))

    def get_comparison_values(row: dict) -> list:
        addresses = (
            row[name].lower()
            for name in ("token_address", "from_address", "to_address")
        )
        return [row["is_canonical"], row["block_number"], row["value"], *addresses]

    node_transfers, changes = {}, {}
    for log in sorted(
        decode_transfer_logs(raw_logs), key=lambda log: log["block_number"]
    ):
        if (
            synced_hashes.get((log["chain_id"], log["block_number"]))
            == log["block_hash"]
        ):
            node_transfers.setdefault(transfer_key(log), log | {"is_canonical": True})
    for key, row in (database.transfers | node_transfers).items():
        if key not in database.transfers:
            changes[key] = row | {"action": "inserted"}
        elif get_comparison_values(row) != get_comparison_values(
            database.transfers[key]
        ):
            changes[key] = row | {"action": "corrected"}
        elif (
            key not in node_transfers
            and row["is_canonical"]
            and (row["chain_id"], row["block_number"]) in reorged_heights
        ):
            changes[key] = row | {"is_canonical": False, "action": "retracted"}
    database.transfers |= changes
    return list(changes.values())


def replacement_alerts(raw_blocks: Iterable[dict]) -> list[dict]:
    hashes_by_chain, alerts = defaultdict(dict), []
    for row in normalize_headers(raw_blocks):
        hash_by_height = hashes_by_chain[row["chain_id"]]
        if (old_hash := hash_by_height.get(row["number"], row["hash"])) != row["hash"]:
            orphaned_hashes = [
                hash_by_height.pop(number)
                for number in list(hash_by_height)
                if number >= row["number"]
            ]
            alerts.append(
                row
                | {
                    "old_hash": old_hash,
                    "new_hash": row["hash"],
                    "undone_heights": len(orphaned_hashes),
                    "is_deep": len(orphaned_hashes) > 3,
                }
            )
        hash_by_height[row["number"]] = row["hash"]
    return alerts


def account_links(stored_transfers: Iterable[dict]) -> list[tuple[str, str]]:
    edges = (
        (row["from_address"].lower(), row["to_address"].lower())
        for row in stored_transfers
        if row["is_canonical"]
    )
    return [edge for edge in edges if edge[0] != edge[1] and ZERO not in edge]


def components(edges: Iterable[tuple[str, str]]) -> dict[str, set[str]]:
    """Map each node to the members of its connected component."""
    members = {}
    for edge in edges:
        smaller, larger = sorted(
            (members.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            members.update(dict.fromkeys(smaller, larger))
    return members


def pagerank(edges: list[tuple[str, str]]) -> list[dict]:
    out_degree = Counter(sender for sender, _ in edges)
    in_degree = Counter(receiver for _, receiver in edges)
    accounts = out_degree.keys() | in_degree.keys()
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        contribs = dict.fromkeys(
            accounts,
            sum(scores[account] for account in accounts - out_degree.keys())
            / len(accounts),
        )
        for sender, receiver in edges:
            contribs[receiver] += scores[sender] / out_degree[sender]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contribs[account]
            for account in accounts
        }
    return [
        {
            "account": a,
            "score": scores[a],
            "received_count": in_degree[a],
            "sent_count": out_degree[a],
        }
        for a in accounts
    ]
