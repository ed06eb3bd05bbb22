"""Chain state persisted by streaming jobs: chain tips and all received headers and transfer logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chainlake.operators.headers import chain_tips
from chainlake.sources.schemas import (
    HEIGHT_KEY,
    TRANSFER_COLUMNS,
    TRANSFER_HEIGHT_KEY,
    TRANSFER_KEY,
)
from chainlake.sources.scratch import materialize, pin
from chainlake.sources.store import Snapshot, Table, Transaction
from chainlake.streaming.keyed_state import KEY_HEIGHT_RANGES, lookup_existing_rows

TIPS = Table("tips", "chain_id BIGINT, tip BIGINT", ["chain_id"])
SEEN_HEADERS = Table(
    "seen_headers",
    "seq BIGINT, chain_id BIGINT, number BIGINT, hash STRING",
    position="number",
)
PROCESSED_LOGS = Table(
    "seen_logs",
    """chain_id BIGINT, tx_hash STRING, log_index INT, block_number BIGINT, token_address STRING,
    from_address STRING, to_address STRING, value STRING, block_hash STRING, seq BIGINT""",
    position="block_number",
)

_HEADER_COLUMNS = ["seq", "chain_id", "number", "hash"]
_LOG_COLUMNS = [*TRANSFER_COLUMNS, "block_hash", "seq"]


def update_chain_tips(transaction: Transaction, headers: DataFrame) -> DataFrame:
    """Update TIPS from a batch of headers. Return each chain's `tip` and `previous_tip` (null for a new chain)."""
    previous_tips = transaction.before.read(TIPS).withColumnRenamed(
        "tip", "previous_tip"
    )
    tips = chain_tips(headers).join(previous_tips, "chain_id", "full")
    tips = pin(
        tips.selectExpr(
            "chain_id", "greatest(tip, previous_tip) AS tip", "previous_tip"
        )
    )
    transaction.replace(TIPS, tips)
    return tips


def build_chain_feed(
    headers: DataFrame, decoded_logs: DataFrame
) -> dict[str, DataFrame]:
    """Combine the header and decoded log streams into a feed whose batches can be passed to `ChainUpdate.record`."""
    return {
        "headers": headers.select(*_HEADER_COLUMNS),
        "logs": decoded_logs.select(*_LOG_COLUMNS),
    }


@dataclass(frozen=True)
class ChainUpdate:
    """A micro-batch from `build_chain_feed` and the transaction that merges it."""

    transaction: Transaction
    new_headers: DataFrame
    new_logs: DataFrame

    @classmethod
    def record(
        cls,
        transaction: Transaction,
        headers: DataFrame,
        logs: DataFrame,
        spans: DataFrame | None = None,
    ) -> "ChainUpdate":
        """Append the batch to the state tables. Streams that look up logs by key must also pass their `key_spans`."""
        transaction.add_all(
            {SEEN_HEADERS: headers, PROCESSED_LOGS: logs}
            | ({} if spans is None else {KEY_HEIGHT_RANGES: spans})
        )
        return cls(transaction, headers, logs)

    @property
    def before(self) -> Snapshot:
        return self.transaction.before

    @property
    def fetched_heights(self) -> DataFrame:
        """The heights of the new headers, as `block_number`."""
        return self.new_headers.selectExpr("number AS block_number", "chain_id")

    def old_headers_at(self, heights: DataFrame) -> DataFrame:
        """Return the headers from earlier batches at the given `block_number`s."""
        return self.before.read_matching(
            SEEN_HEADERS,
            heights.selectExpr("block_number AS number", "chain_id"),
            HEIGHT_KEY,
        )

    def headers_for(self, heights: DataFrame) -> DataFrame:
        """Union all new headers with the previously stored headers at the given `block_number`s."""
        return self.new_headers.unionByName(self.old_headers_at(heights))

    def logs_of_affected_keys(self, extra_logs: DataFrame | None = None) -> DataFrame:
        """Return all stored and new logs for keys that have a new log or a log at a height with a new header."""
        if not self.before.holds(PROCESSED_LOGS):
            return self.new_logs
        affected_logs = self.new_logs.unionByName(
            self.before.read_matching(
                PROCESSED_LOGS, self.fetched_heights, TRANSFER_HEIGHT_KEY
            )
        )
        if extra_logs is not None:
            affected_logs = affected_logs.unionByName(extra_logs)
        keys = materialize(affected_logs.select(*TRANSFER_KEY, "block_number"))
        return materialize(
            lookup_existing_rows(self.transaction, PROCESSED_LOGS, keys, TRANSFER_KEY)
        ).unionByName(self.new_logs)
