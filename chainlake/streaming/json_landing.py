"""Parse and index RPC responses directly from JSON Lines landing files.

A header and its logs come from separate calls, and either response may be an error, a duplicate or from another fork.
A block's transfers are therefore taken only from a single response known to be complete and to match that block. Each
batch is parsed into typed tables, from which the affected heights are recomputed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, struct, to_json, when

from chainlake.operators import pairing
from chainlake.plans import ingestion
from chainlake.primitives.concurrency import run_concurrently
from chainlake.primitives.keyed import diff_rows
from chainlake.sources.json_lines import UNREADABLE, read_json_lines
from chainlake.sources.layout import partition_by_hash
from chainlake.sources.schemas import BLOCK_KEY, TRANSFER_KEY
from chainlake.sources.scratch import materialize, scratch_scope
from chainlake.sources.store import Snapshot, Store, Table, Transaction
from chainlake.streaming.runner import Polling, follow

RESPONSE_BLOCKS = Table(
    "answered_blocks",
    """chain_id BIGINT, number BIGINT, hash STRING, parent_hash STRING, block_time TIMESTAMP_NTZ, is_canonical BOOLEAN,
    is_processed BOOLEAN, transfer_count BIGINT, value_sum STRING""",
    BLOCK_KEY,
    "number",
    ["hash"],
)
RESPONSE_TRANSFERS = Table(
    "answered_transfers",
    """chain_id BIGINT, tx_hash STRING, log_index INT, block_number BIGINT, token_address STRING, from_address STRING,
    to_address STRING, value STRING, block_hash STRING, is_canonical BOOLEAN""",
    [*TRANSFER_KEY, "block_number", "block_hash"],
    "block_number",
    ["tx_hash"],
)
LOG_ARRAYS = Table(
    "log_arrays",
    "response_id BIGINT, chain_id BIGINT, number BIGINT, is_empty BOOLEAN, hash STRING",
    position="number",
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    "line STRING, reason STRING",
    split=partition_by_hash("line", 16),
)


def ingest_json_blocks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Parse the answers in the folder `rpc_responses.jsonl` into typed tables and quarantines. Returns the headers."""
    return ingest_lines(
        _stream_response_lines(spark, data_dir), Store(spark, store_dir), polling
    )[0]


def ingest_json_logs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Parse the answers in the folder `rpc_responses.jsonl` into typed tables and quarantines. Returns the logs."""
    return ingest_lines(
        _stream_response_lines(spark, data_dir), Store(spark, store_dir), polling
    )[1]


def index_json_landing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Index the node's answers in the folder `rpc_responses.jsonl`, with a block's transfers wholly or not at all."""
    return index_lines(
        _stream_response_lines(spark, data_dir), Store(spark, store_dir), polling
    )


def json_redo_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the heights that `index_json_landing` left incomplete in the store at `data_dir`, and what each is missing."""
    snapshot = Store(spark, data_dir).snapshot()
    return pairing.unfinished_heights(
        snapshot.read(RESPONSE_BLOCKS), snapshot.read(LOG_ARRAYS)
    )


def ingest_lines(
    lines: DataFrame, store: Store, polling: Polling | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse responses from `read_json_lines` in streaming or batch mode. Return all valid headers and logs so far.

    A store ingests each response only once, so a response parsed without indexing could never be indexed there.
    """
    if store.snapshot().holds(LOG_ARRAYS):
        raise ValueError(
            f"{store.root} holds an index, which would never see these answers"
        )
    _merge_lines(lines, store, parse_lines, ingestion.NODE_ANSWERS, polling)
    snapshot = store.snapshot()
    return snapshot.read(ingestion.NODE_HEADERS).drop("unix_time"), snapshot.read(
        ingestion.NODE_LOGS
    ).drop("topic0")


def index_lines(
    lines: DataFrame, store: Store, polling: Polling | None = None
) -> DataFrame:
    """Index responses from `read_json_lines` in streaming or batch mode. Return the canonical block at each height."""
    snapshot = store.snapshot()
    if snapshot.holds(ingestion.NODE_ANSWERS) and not snapshot.holds(LOG_ARRAYS):
        raise ValueError(
            f"{store.root} holds answers that were only parsed, which an index there would never see"
        )
    _merge_lines(lines, store, merge_lines, RESPONSE_BLOCKS, polling)
    return store.read(RESPONSE_BLOCKS).filter("is_canonical").drop("is_canonical")


def parse_lines(
    transaction: Transaction, lines: DataFrame
) -> ingestion.ParsedResponses:
    """Add new responses to the typed tables and quarantine malformed or incomplete lines."""
    spark = lines.sparkSession
    before = transaction.before
    responses = lines.drop(UNREADABLE)
    is_incomplete = "response_id IS NULL OR chain_id IS NULL OR rpc_method IS NULL OR received_at IS NULL"
    reason = when(col(UNREADABLE).isNotNull(), "unreadable").when(
        expr(is_incomplete), "incomplete"
    )
    classified_lines = lines.withColumn("reason", reason)

    def quarantine_invalid_lines() -> None:
        line = coalesce(UNREADABLE, to_json(struct(*responses.columns))).alias("line")
        invalid_lines = (
            classified_lines.filter("reason IS NOT NULL")
            .select(line, "reason")
            .distinct()
        )
        already_quarantined = before.read_matching(
            QUARANTINED_LINES, invalid_lines, ["line"]
        )
        transaction.add(
            QUARANTINED_LINES,
            invalid_lines.join(already_quarantined, "line", "left_anti"),
        )

    valid_responses = classified_lines.filter("reason IS NULL").select(
        *responses.columns
    )
    parsed, _ = run_concurrently(
        spark,
        lambda: ingestion.ingest_responses(transaction, valid_responses),
        quarantine_invalid_lines,
    )
    return parsed


def merge_lines(transaction: Transaction, lines: DataFrame) -> None:
    spark = lines.sparkSession
    before = transaction.before
    parsed = parse_lines(transaction, lines)
    arrays = transaction.add(LOG_ARRAYS, pairing.log_arrays(parsed.entries))
    heights = materialize(
        arrays.select("number", "chain_id").union(
            parsed.headers.select("number", "chain_id")
        )
    )

    def read_affected_rows(snapshot: Snapshot, table: Table) -> DataFrame:
        return snapshot.read_matching(
            table,
            heights.toDF(table.position, "chain_id"),
            [table.position, "chain_id"],
        )

    def write_changes(table: Table, new_rows: DataFrame) -> None:
        is_initial_load = not before.has_rows(table)
        transaction.add(
            table,
            (
                new_rows
                if is_initial_load
                else diff_rows(read_affected_rows(before, table), new_rows, table.key)
            ),
        )

    typed_tables = ingestion.NODE_HEADERS, LOG_ARRAYS, ingestion.NODE_LOGS
    all_headers, all_arrays, all_logs = (
        read_affected_rows(transaction.after, table) for table in typed_tables
    )
    paired_blocks = materialize(pairing.pair_blocks_with_logs(all_headers, all_arrays))
    transfers = materialize(pairing.get_paired_transfers(paired_blocks, all_logs))
    run_concurrently(
        spark,
        lambda: write_changes(RESPONSE_TRANSFERS, transfers),
        lambda: write_changes(
            RESPONSE_BLOCKS, pairing.with_transfer_totals(paired_blocks, transfers)
        ),
    )


def _stream_response_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_json_lines(
        spark, f"{data_dir}/rpc_responses.jsonl", "rpc_responses", as_stream=True
    )


def _merge_lines(
    lines: DataFrame,
    store: Store,
    merge: Callable,
    table: Table,
    polling: Polling | None,
) -> None:
    if lines.isStreaming:
        follow({"lines": lines}, store, merge, table, polling)
    else:
        with scratch_scope(store.spark), store.transaction() as transaction:
            # Spark detects corrupt records using only the selected fields, so materialize all of them before column pruning.
            merge(transaction, materialize(lines))
