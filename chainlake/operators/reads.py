"""Read API. Queued requests are served in batches, with one join per request type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainlake.operators.headers import (
    current_hashes,
    current_headers,
    filter_logs_by_blocks,
)
from chainlake.operators.logs import well_formed_logs
from chainlake.primitives.keyed import first_by, last_by, semi_join, allow_skew_join
from chainlake.primitives.ranges import (
    bucket_of,
    covered_buckets,
    fan_out_join,
    paginate,
    prune_to_ranges,
    within_ranges,
)
from chainlake.sources.layout import HEIGHT_BUCKET
from chainlake.sources.schemas import HEIGHT_KEY, TRANSFER_COLUMNS, TRANSFER_HEIGHT_KEY
from chainlake.sources.scratch import materialize, pin

BLOCK_COLUMNS = ["id", "hash", "number", "parent_hash", "block_time"]

_BUCKET_KEY = ["bucket", "chain_id"]


def canonical_by_height(blocks: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the canonical block at each `block_number`, breaking ties by highest id."""
    canonical = blocks.filter("is_canonical").withColumnRenamed(
        "number", "block_number"
    )
    latest_values = (expr(f"max_by({name}, id) AS {name}") for name in columns)
    return allow_skew_join(canonical.groupBy(*TRANSFER_HEIGHT_KEY).agg(*latest_values))


def blocks_by_id_or_hash(
    requests: DataFrame, id_candidates: DataFrame, hash_candidates: DataFrame
) -> DataFrame:
    """Look up blocks by id or exact hash, including non-canonical ones. Returns one row per request."""
    by_id = _find_blocks(
        requests.filter("op = 'block_by_id'").withColumnRenamed("block_id", "id"),
        id_candidates,
        "id",
    )
    return by_id.unionByName(
        _find_blocks(requests.filter("op = 'block_by_hash'"), hash_candidates, "hash")
    )


def blocks_by_number(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Look up canonical blocks by number. Returns one row per request."""
    return _find_blocks(
        requests.filter("op = 'block_by_number'"),
        blocks.filter("is_canonical"),
        "number",
    ).drop("op")


def _find_blocks(requests: DataFrame, blocks: DataFrame, lookup_col: str) -> DataFrame:
    join_key = ["wanted", "chain_id"]
    lookups = requests.selectExpr(
        "request_id", "op", "chain_id", f"{lookup_col} AS wanted"
    )
    candidates = blocks.selectExpr(
        "chain_id", f"{lookup_col} AS wanted", *BLOCK_COLUMNS
    )
    latest_matches = allow_skew_join(
        last_by(semi_join(candidates, lookups, join_key), join_key, "id")
    )
    return lookups.join(latest_matches, join_key, "left").selectExpr(
        "request_id", "op", "chain_id", "id IS NOT NULL AS found", *BLOCK_COLUMNS
    )


def transfers_by_key(requests: DataFrame, transfers: DataFrame) -> DataFrame:
    """Look up transfers by exact hash and log index, including non-canonical ones. Returns one row per request."""
    join_key = ["hash", "wanted_index", "chain_id"]
    lookups = requests.filter("op = 'transfer_by_key'").selectExpr(
        "request_id", "chain_id", "hash", "log_index AS wanted_index"
    )
    candidates = transfers.selectExpr(
        "tx_hash AS hash", "log_index AS wanted_index", *TRANSFER_COLUMNS
    )
    # The left join cannot broadcast the requests, but a semi join can, which avoids shuffling the large table.
    matches = semi_join(candidates, lookups, join_key)
    return lookups.join(matches, join_key, "left").selectExpr(
        "request_id", "tx_hash IS NOT NULL AS found", *TRANSFER_COLUMNS
    )


def block_pages(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Paginate each chain's canonical blocks, ordered by number descending, then id ascending."""
    canonical = blocks.filter("is_canonical").selectExpr(
        "chain_id", *BLOCK_COLUMNS, "~number AS age"
    )
    return paginate(
        requests.filter("op = 'list_blocks'"), canonical, ["chain_id"], ["age", "id"]
    ).drop("age")


def transfer_pages(requests: DataFrame, transfers: DataFrame) -> DataFrame:
    """Paginate a transaction's transfers, including non-canonical ones, ordered by log index ascending."""
    join_key = ["tx_hash", "chain_id"]
    page_requests = requests.filter("op = 'list_transfers'").withColumnRenamed(
        "hash", "tx_hash"
    )
    matches = materialize(
        semi_join(transfers, page_requests, join_key).select(*TRANSFER_COLUMNS)
    )
    return paginate(page_requests, matches, join_key, ["log_index"])


def logs_in_ranges(
    requests: DataFrame, raw_logs: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the well-formed logs of the node's current blocks in each requested range."""
    ranges = _RangeRequests(requests, headers)
    logs = well_formed_logs(ranges.narrow(raw_logs, "block_number"))
    current_logs = filter_logs_by_blocks(logs, current_hashes(ranges.covered_headers))
    columns = [
        "block_number",
        "log_index",
        "chain_id",
        "tx_hash",
        "address",
        "topics",
        "data",
    ]
    deduplicated = first_by(
        current_logs.select(*columns, "seq"),
        ["block_number", "log_index", "chain_id"],
        "seq",
    )
    return ranges.serve(deduplicated, "block_number").select("request_id", *columns)


def headers_in_ranges(requests: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the node's current headers in each requested range."""
    ranges = _RangeRequests(requests, headers)
    matches = ranges.serve(current_headers(ranges.covered_headers), "number")
    return matches.select("request_id", *HEIGHT_KEY, "hash", "parent_hash", "unix_time")


def transfers_in_ranges(requests: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the stored transfers in each requested range, including non-canonical ones."""
    heights = transfers.selectExpr("chain_id", "block_number AS number")
    return _RangeRequests(requests, heights).serve(transfers, "block_number")


def requested_ranges(requests: DataFrame) -> DataFrame:
    """Return the inclusive height range [`low`, `high`] of each range request."""
    range_requests = requests.filter("op = 'logs_in_range'")
    return range_requests.selectExpr(
        "request_id", "chain_id", "number AS low", "to_number AS high"
    )


class _RangeRequests:
    """Queued height range requests, resolved to the buckets that contain headers."""

    def __init__(self, requests: DataFrame, headers: DataFrame):
        if HEIGHT_BUCKET in headers.columns:
            headers = prune_to_ranges(headers, requested_ranges(requests), "number")
        self._wanted = materialize(
            covered_buckets(requested_ranges(requests), headers, ["chain_id"], "number")
        )
        self._hulls = pin(
            self._wanted.groupBy("chain_id").agg(
                expr("min(low) AS low"), expr("max(high) AS high")
            )
        )
        candidates = self.narrow(headers, "number").select("*", bucket_of("number"))
        self.covered_headers = semi_join(candidates, self._wanted, _BUCKET_KEY)

    def narrow(self, df: DataFrame, height_col: str) -> DataFrame:
        """Prune the scan to the range between each chain's lowest and highest requested height."""
        return within_ranges(df, self._hulls, "chain_id", height_col)

    def serve(self, df: DataFrame, height_col: str) -> DataFrame:
        joined = fan_out_join(
            self._wanted,
            df.select("*", bucket_of(height_col)),
            _BUCKET_KEY,
            "request_id",
        )
        return joined.filter(f"{height_col} BETWEEN low AND high")


def store_status(blocks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return each chain's row counts and its latest canonical, processed and finalized heights."""
    block_stats = blocks.groupBy("chain_id").agg(
        expr("count(*) AS block_count"),
        expr("count_if(is_canonical) AS canonical_blocks"),
        expr("max(IF(is_canonical, number, NULL)) AS latest_number"),
        expr(
            "max(IF(is_canonical AND processed_at IS NOT NULL, number, NULL)) AS latest_processed"
        ),
        expr(
            "max(IF(is_canonical AND status = 'FINALIZED', number, NULL)) AS latest_finalized"
        ),
    )
    transfer_stats = transfers.groupBy("chain_id").agg(
        expr("count(*) AS transfer_count"),
        expr("count_if(is_canonical) AS canonical_transfers"),
    )
    count_cols = [
        "block_count",
        "transfer_count",
        "canonical_blocks",
        "canonical_transfers",
    ]
    joined = block_stats.join(transfer_stats, "chain_id", "full").fillna(0, count_cols)
    return joined.select(
        "chain_id", *count_cols, "latest_number", "latest_processed", "latest_finalized"
    )


def final_transfers(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the canonical transfers in finalized canonical blocks, with the block hash and time."""
    finalized_blocks = canonical_by_height(
        blocks.filter("status = 'FINALIZED'"), "hash", "block_time"
    )
    joined = transfers.filter("is_canonical").join(
        finalized_blocks, TRANSFER_HEIGHT_KEY
    )
    return joined.selectExpr(*TRANSFER_COLUMNS, "hash AS block_hash", "block_time")
