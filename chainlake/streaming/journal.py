"""Incrementally update the replayed tables as new journal calls arrive.

A stored row reflects every call applied to it, so in-order calls are applied directly to the stored rows without
reading the call history. Only when a chain receives a late or duplicate call are the rows affected by its batch
recomputed from their history, with the late call replayed in sequence order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from chainlake.operators import journal
from chainlake.plans.journal import REPLAYED_BLOCKS, REPLAYED_TRANSFERS
from chainlake.primitives.concurrency import run_concurrently
from chainlake.primitives.keyed import diff_rows
from chainlake.primitives.ranges import MAX_POSITION, bounding_ranges, within_ranges
from chainlake.sources.layout import partition_by_time
from chainlake.sources.schemas import HEIGHT_KEY, SCHEMAS, TRANSFER_KEY
from chainlake.sources.scratch import materialize, pin
from chainlake.sources.store import Snapshot, Store, Table, Transaction
from chainlake.sources.tables import stream_table
from chainlake.streaming.keyed_state import (
    KEY_HEIGHT_RANGES,
    lookup_existing_rows,
    key_spans,
)
from chainlake.streaming.runner import Polling, follow

# Call history, split into calls that target a single row or height and calls that affect a range of heights.
ROW_CALLS = Table("row_calls", SCHEMAS["store_calls"], position="height")
RANGE_CALLS = Table(
    "range_calls",
    SCHEMAS["store_calls"],
    split=partition_by_time("called_at", hours=7 * 24),
)
# Heights with a canonical block that is not yet finalized.
UNFINALIZED_HEIGHTS = Table(
    "open_heights", "number BIGINT, chain_id BIGINT", HEIGHT_KEY, "number"
)
LAST_CALLS = Table("last_calls", "chain_id BIGINT, last_seq BIGINT")

_IS_RANGE_CALL = f"op IN {('mark_finalized', *journal.TRUNCATION_OPS)}"
_IS_BLOCK_CALL = "op IN ('save_block', 'mark_processed')"
_HEIGHT_COLUMNS = ["height", "chain_id"]


def stream_journal_snapshot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    polling: Polling | None = None,
) -> DataFrame:
    """Atomically apply new journal calls to the latest block and transfer tables. Return their counts per height."""
    calls = journal.usable_calls(
        stream_table(spark, data_dir, "store_calls"), *journal.REQUIRED_ARGUMENTS
    )
    feed = {
        "calls": calls,
        "spans": key_spans(calls.filter("op = 'save_transfer'"), height="height"),
    }
    store = Store(spark, store_dir)
    blocks = follow(feed, store, merge_calls, REPLAYED_BLOCKS, polling)
    return journal.height_summary(blocks, store.read(REPLAYED_TRANSFERS))


def merge_calls(transaction: Transaction, calls: DataFrame, spans: DataFrame) -> None:
    """Recompute only the rows affected by the new calls and write the changes."""
    before = transaction.before
    spark = calls.sparkSession
    chains = pin(
        bounding_ranges(calls, "chain_id", "seq").join(
            before.read(LAST_CALLS), "chain_id", "full"
        )
    )
    late_chains = chains.filter("low <= last_seq")
    in_order_chains = chains.filter("low > last_seq OR last_seq IS NULL")
    if not late_chains.isEmpty():
        calls = calls.join(
            within_ranges(before.read(RANGE_CALLS), late_chains, "chain_id", "seq"),
            "seq",
            "left_anti",
        )
    history = {
        RANGE_CALLS: calls.filter(_IS_RANGE_CALL),
        ROW_CALLS: calls.filter(f"NOT {_IS_RANGE_CALL}"),
    }

    def apply_calls() -> None:
        transaction.add(KEY_HEIGHT_RANGES, spans)
        for chain_group, apply_fn in (
            (in_order_chains, _apply_in_order_calls),
            (late_chains, _replay),
        ):
            if not chain_group.isEmpty():
                apply_fn(transaction, calls.join(chain_group, "chain_id", "left_semi"))

    run_concurrently(
        spark,
        apply_calls,
        lambda: transaction.add_all(history),
        lambda: transaction.replace(
            LAST_CALLS,
            chains.selectExpr("chain_id", "greatest(high, last_seq) AS last_seq"),
        ),
    )


def _apply_in_order_calls(transaction: Transaction, calls: DataFrame) -> None:
    """Apply in-order calls to the stored rows that they target, roll back or finalize."""
    before = transaction.before
    if not before.holds(LAST_CALLS):
        _replace_affected_rows(
            transaction,
            calls,
            lambda _: journal.replay_blocks(calls),
            lambda _: journal.replay_transfers(calls),
        )
        return
    rollback_ranges = pin(_get_rollback_ranges(calls))
    heights_to_finalize = before.read_ranges(
        UNFINALIZED_HEIGHTS, _get_finalization_ranges(calls)
    )
    _replace_affected_rows(
        transaction,
        calls,
        lambda blocks: journal.apply_calls_to_blocks(blocks, calls),
        lambda transfers: journal.apply_calls_to_transfers(transfers, calls),
        more_heights=heights_to_finalize.union(
            before.read_ranges(REPLAYED_BLOCKS, rollback_ranges).select(*HEIGHT_KEY)
        ),
        more_transfers=before.read_ranges(REPLAYED_TRANSFERS, rollback_ranges),
    )


def _replay(transaction: Transaction, calls: DataFrame) -> None:
    calls = _with_related_calls(transaction, calls)
    _replace_affected_rows(
        transaction,
        calls,
        lambda _: journal.replay_blocks(calls),
        lambda _: journal.replay_transfers(calls),
    )


def _replace_affected_rows(
    transaction: Transaction,
    calls: DataFrame,
    transform_blocks: Callable[[DataFrame], DataFrame],
    transform_transfers: Callable[[DataFrame], DataFrame],
    more_heights: DataFrame | None = None,
    more_transfers: DataFrame | None = None,
) -> None:
    """Recompute and replace the rows targeted by the calls, plus those given by `more_heights` and `more_transfers`."""
    before = transaction.before

    def write_changes(table: Table, old_rows: DataFrame, new_rows: DataFrame) -> None:
        transaction.add(
            table,
            (
                diff_rows(old_rows, new_rows, table.key)
                if before.has_rows(table)
                else new_rows
            ),
            moved_from=old_rows,
        )

    def rewrite_blocks() -> None:
        heights = calls.filter(_IS_BLOCK_CALL).selectExpr(
            "height AS number", "chain_id"
        )
        heights = heights if more_heights is None else heights.union(more_heights)
        old_rows = materialize(
            before.read_matching(REPLAYED_BLOCKS, heights, HEIGHT_KEY)
        )
        new_rows = materialize(transform_blocks(old_rows))
        run_concurrently(
            calls.sparkSession,
            lambda: write_changes(REPLAYED_BLOCKS, old_rows, new_rows),
            lambda: write_changes(
                UNFINALIZED_HEIGHTS,
                _get_unfinalized_heights(old_rows),
                _get_unfinalized_heights(new_rows),
            ),
        )

    def rewrite_transfers() -> None:
        save_calls = calls.filter("op = 'save_transfer'").withColumnRenamed(
            "height", "block_number"
        )
        old_rows = lookup_existing_rows(
            transaction, REPLAYED_TRANSFERS, save_calls, TRANSFER_KEY
        )
        old_rows = materialize(
            old_rows
            if more_transfers is None
            else old_rows.unionByName(more_transfers).distinct()
        )
        write_changes(
            REPLAYED_TRANSFERS, old_rows, materialize(transform_transfers(old_rows))
        )

    run_concurrently(calls.sparkSession, rewrite_blocks, rewrite_transfers)


def _with_related_calls(transaction: Transaction, calls: DataFrame) -> DataFrame:
    """Return the new calls, all save calls for the rows they can affect, and the range calls since those saves.

    A finalization affects only unfinalized heights. If it arrives late, it also affects rows that were rolled back later.
    """
    before = transaction.before
    rollback_candidates = calls.unionByName(
        _read_range_calls_since(before, calls.filter("op = 'mark_finalized'"))
    )
    affected_calls = materialize(
        calls.unionByName(
            before.read_ranges(ROW_CALLS, _get_rollback_ranges(rollback_candidates))
        )
    )
    heights_to_finalize = before.read_ranges(
        UNFINALIZED_HEIGHTS, _get_finalization_ranges(calls)
    )
    heights = (
        affected_calls.filter(_IS_BLOCK_CALL)
        .select(*_HEIGHT_COLUMNS)
        .union(heights_to_finalize)
    )
    block_calls = before.read_matching(ROW_CALLS, heights, _HEIGHT_COLUMNS).filter(
        _IS_BLOCK_CALL
    )
    transfer_calls = lookup_existing_rows(
        transaction,
        ROW_CALLS,
        affected_calls.filter("op = 'save_transfer'"),
        TRANSFER_KEY,
    )
    related_calls = materialize(
        calls.unionByName(block_calls).unionByName(
            transfer_calls.filter("op = 'save_transfer'")
        )
    )
    return related_calls.unionByName(
        materialize(_read_range_calls_since(before, related_calls))
    )


def _get_unfinalized_heights(blocks: DataFrame) -> DataFrame:
    return (
        blocks.filter("is_canonical AND status = 'PENDING'")
        .select(*HEIGHT_KEY)
        .distinct()
    )


def _get_rollback_ranges(calls: DataFrame) -> DataFrame:
    rollbacks = calls.filter(f"op IN {journal.TRUNCATION_OPS}").groupBy("chain_id")
    return rollbacks.agg(
        expr("try_add(min(height), 1) AS low"), lit(MAX_POSITION).alias("high")
    )


def _get_finalization_ranges(calls: DataFrame) -> DataFrame:
    finalizations = calls.filter("op = 'mark_finalized'").groupBy("chain_id")
    return finalizations.agg(
        lit(-MAX_POSITION).alias("low"), expr("max(height) AS high")
    )


def _read_range_calls_since(snapshot: Snapshot, calls: DataFrame) -> DataFrame:
    seq_ranges = calls.groupBy("chain_id").agg(
        expr("min(seq) AS low"), lit(MAX_POSITION).alias("high")
    )
    return within_ranges(snapshot.read(RANGE_CALLS), seq_ranges, "chain_id", "seq")
