"""Plan and apply index runs for all chains and heights in one batch.

A sequential indexer validates each parent link, backtracks on a mismatch, and stops at the first header it
cannot link. Those decisions depend only on the node's and the store's hashes at each height, so this module
compares the hashes in a single aggregation and derives each chain's stopping heights as minima and maxima
over the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chainlake.operators import mutations
from chainlake.operators.headers import (
    chain_tips,
    current_headers,
    lowercase_hashes,
    filter_raw_logs_by_blocks,
)
from chainlake.operators.logs import log_completeness
from chainlake.operators.settings import IS_LAGGING, with_settings
from chainlake.primitives.ranges import MAX_POSITION, within_ranges
from chainlake.sources.schemas import BLOCK_KEY, HEIGHT_KEY, TRANSFER_KEY
from chainlake.sources.scratch import materialize_lookup, pin

# Maximum number of mismatched heights allowed in the common ancestor search.
MAX_REORG_DEPTH = 1000
# A reorganization deeper than this raises an alert.
DEEP_REORG_DEPTH = 3


def last_processed(blocks: DataFrame) -> DataFrame:
    """Return the height of the highest processed canonical block for each chain."""
    processed = blocks.filter("is_canonical AND processed_at IS NOT NULL")
    return processed.groupBy("chain_id").agg(F.max("number").alias("last_processed"))


def resume_ranges(
    settings: DataFrame, blocks: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the inclusive height range of the next run for each chain with headers.

    A run starts after the last processed canonical block, or at `start_block` if that block is missing or at
    height 0. It ends `ingestion_depth` below the tip.
    """
    return with_settings(
        chain_tips(headers).join(last_processed(blocks), "chain_id", "left"), settings
    ).selectExpr(
        "chain_id",
        "tip",
        "last_processed",
        "IF(last_processed != 0, last_processed + 1, start_block) AS range_start",
        "tip - ingestion_depth AS range_end",
        "greatest(range_end - range_start + 1, 0) AS block_count",
        """CASE WHEN range_start IS NULL THEN 'no_start_block' WHEN block_count = 0 THEN 'idle'
            ELSE 'behind' END AS state""",
        "safe_depth",
    )


def common_ancestors(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Find the highest height where the store and node agree per chain. `outcome` explains a failed search."""
    stored_tips = pin(
        blocks.filter("is_canonical")
        .groupBy("chain_id")
        .agg(F.max("number").alias("top"))
    )
    search_ranges = stored_tips.selectExpr(
        "chain_id", f"greatest(top - {MAX_REORG_DEPTH}, 0) AS low", "top AS high"
    )
    blocks, headers = (
        within_ranges(df, search_ranges, "chain_id", "number")
        for df in (blocks, headers)
    )
    agreed_hash = expr(
        "max_by(agreed_hash, IF(header_is_stored, number, NULL)) AS agreed_hash"
    )
    comparison = _compare_hashes(lowercase_hashes(blocks), current_headers(headers))
    return _search_ancestors(stored_tips, comparison, agreed_hash).selectExpr(
        "chain_id",
        "top AS stored_top",
        "search AS outcome",
        "ancestor",
        "IF(ancestor IS NULL, NULL, agreed_hash) AS ancestor_hash",
        "top - ancestor AS heights_to_roll_back",
    )


def find_conflicting_heights(blocks: DataFrame, node_headers: DataFrame) -> DataFrame:
    """Return the heights where the current header, its child's parent hash and the stored block disagree."""
    has_conflict = """
        has_header AND has_child AND NOT child_on_header OR has_header AND has_block AND NOT header_is_stored
        OR has_child AND has_block AND NOT child_on_block"""
    return (
        _compare_hashes(blocks, node_headers).filter(has_conflict).select(*HEIGHT_KEY)
    )


def run_scan_ranges(ranges: DataFrame) -> DataFrame:
    """Return the height ranges (`low` through `high`) that runs over `resume_ranges` may read."""
    behind = ranges.filter("state = 'behind'")
    return behind.selectExpr(
        "chain_id", f"range_start - 1 - {MAX_REORG_DEPTH} AS low", "range_end AS high"
    )


def plan_runs(
    ranges: DataFrame, blocks: DataFrame, node_headers: DataFrame
) -> DataFrame:
    """Build each chain's run plan from `resume_ranges`, the stored blocks and the node's current headers.

    If `ancestor` is set, everything above it is rolled back. Then `first_height` through `last_good_height`
    are indexed. If a parent hash mismatch stops indexing early, everything at or above that height (`clash_at`) is
    also rolled back. Finally, blocks up to `final_up_to` are finalized. `outcome` is 'caught_up', 'stopped_early'
    (missing header or parent hash mismatch), 'ancestor_not_found', 'idle' or 'no_start_block'.
    """
    links_after_rollback = "child_on_header OR header_is_stored AND child_on_block"
    search_results = _search_ancestors(
        ranges.selectExpr("*", "range_start - 1 AS top"),
        _compare_hashes(blocks, node_headers),
        expr("bool_or(number = top AND has_child) AS can_start"),
        expr(
            "bool_or(number = top AND has_child AND has_block AND NOT child_on_block) AS is_forked"
        ),
        expr(
            "min(IF(number > top AND NOT (child_on_header OR child_on_block), number, NULL)) AS dead_end"
        ),
        expr(
            "min(IF(number > top AND NOT child_on_header, number, NULL)) AS broken_link"
        ),
        expr("min(IF(number >= top AND NOT has_child, number, NULL)) AS childless"),
        expr(
            f"collect_list(IF(is_searched AND NOT ({links_after_rollback}), number, NULL)) AS broken_below"
        ),
    )
    last_good_height = """CASE
        WHEN is_forked AND ancestor IS NOT NULL
            THEN least(array_min(filter(broken_below, height -> height >= ancestor)), broken_link, range_end)
        WHEN can_start AND NOT is_forked THEN least(dead_end, range_end)
        ELSE top END"""
    outcome = """CASE
        WHEN state != 'behind' THEN state
        WHEN is_forked AND ancestor IS NULL THEN 'ancestor_not_found'
        WHEN last_good_height < range_end THEN 'stopped_early'
        ELSE 'caught_up' END"""
    is_parent_mismatch = (
        "outcome = 'stopped_early' AND can_start AND last_good_height < childless"
    )
    return search_results.withColumn(
        "ancestor", expr("IF(is_forked, ancestor, NULL)")
    ).selectExpr(
        "chain_id",
        "tip",
        "range_start",
        "range_end",
        "IF(is_forked, search, NULL) AS ancestor_search",
        "ancestor",
        "range_start - ancestor AS reorg_depth",
        f"(reorg_depth > {DEEP_REORG_DEPTH}) IS TRUE AS is_deep_reorg",
        "coalesce(ancestor + 1, range_start) AS first_height",
        f"{last_good_height} AS last_good_height",
        "coalesce(last_good_height - first_height + 1, 0) AS blocks_indexed",
        f"{outcome} AS outcome",
        f"IF({is_parent_mismatch}, last_good_height + 1, NULL) AS clash_at",
        "tip - safe_depth AS final_up_to",
        "tip - IF(blocks_indexed > 0 OR ancestor IS NOT NULL, last_good_height, last_processed) AS lag",
        f"({IS_LAGGING}) IS TRUE AS is_lagging",
    )


def drop_replaced_blocks(blocks: DataFrame, replaced: DataFrame) -> DataFrame:
    """Drop each chain's blocks at or above `replaced_from`."""
    remaining = blocks.join(replaced, "chain_id", "left").filter(
        "(number >= replaced_from) IS NOT TRUE"
    )
    return remaining.select(*blocks.columns)


def with_rewinds(plans: DataFrame, replaced: DataFrame) -> DataFrame:
    """Extend plans built on `drop_replaced_blocks` output to roll back the dropped blocks, up to `replaced_to`."""
    ancestor = "coalesce(ancestor, replaced_from - 1)"
    depth = f"coalesce(replaced_to + 1 - {ancestor}, reorg_depth)"
    overrides = {
        "ancestor_search": "coalesce(ancestor_search, IF(replaced_from IS NULL, NULL, 'found'))",
        "ancestor": ancestor,
        "reorg_depth": depth,
        "is_deep_reorg": f"({depth} > {DEEP_REORG_DEPTH}) IS TRUE",
    }
    columns = (f"{overrides.get(name, name)} AS {name}" for name in plans.columns)
    return plans.join(replaced, "chain_id", "left").selectExpr(*columns)


def drop_remined_transfers(
    transfers: DataFrame, plans: DataFrame, decoded: DataFrame, rewound: DataFrame
) -> DataFrame:
    """Drop orphaned transfers from `rewound_from` up that were re-mined, so they are inserted at their new height."""
    bounds = rewound.join(plans.select("chain_id", "ancestor"), "chain_id")
    is_orphaned = (
        "block_number >= rewound_from AND (NOT is_canonical OR block_number > ancestor)"
    )
    remined = (
        transfers.join(bounds, "chain_id")
        .filter(is_orphaned)
        .join(decoded, TRANSFER_KEY, "left_semi")
    )
    return transfers.join(remined, TRANSFER_KEY, "left_anti").select(*transfers.columns)


def indexed_ranges(plans: DataFrame) -> DataFrame:
    """Return the height ranges (`low` through `high`) that the plans index."""
    return plans.selectExpr(
        "chain_id", "first_height AS low", "last_good_height AS high"
    )


def rewritten_ranges(plans: DataFrame) -> DataFrame:
    """Return the height ranges (`low` through `high`) where the plans may change more than a block's status."""
    return plans.selectExpr(
        "chain_id", "first_height AS low", f"{MAX_POSITION} AS high"
    )


def rolled_back_ranges(plans: DataFrame) -> DataFrame:
    """Return the height ranges (`low` through `high`) that the plans roll back."""
    return plans.selectExpr(
        "chain_id", "coalesce(ancestor + 1, clash_at) AS low", f"{MAX_POSITION} AS high"
    )


def blocks_to_finalize(blocks: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the blocks below `rewritten_ranges` that the plans finalize."""
    finalizable = blocks.join(plans, "chain_id").filter(
        mutations.is_finalizable("final_up_to")
    )
    return finalizable.filter("(number >= first_height) IS NOT TRUE").select(
        *blocks.columns
    )


def index_blocks(
    blocks: DataFrame,
    plans: DataFrame,
    headers: DataFrame,
    last_id: Column,
    now: Column,
) -> DataFrame:
    """Apply the plans to blocks: upsert the planned headers, roll back, mark as processed and finalize."""
    upserted = mutations.upsert_blocks(blocks, headers, last_id, now)
    rolled_back = _roll_back(upserted, "number", plans, now)
    processed = mutations.mark_processed(
        rolled_back, "number BETWEEN first_height AND last_good_height", now
    )
    return mutations.finalize(processed, "final_up_to").select(*blocks.columns)


def index_transfers(
    transfers: DataFrame, plans: DataFrame, decoded: DataFrame, now: Column
) -> DataFrame:
    """Apply the plans to transfers: upsert the decoded transfers (one per key) and roll back."""
    upserted = mutations.upsert_transfers(transfers, decoded)
    return _roll_back(upserted, "block_number", plans, now).select(*transfers.columns)


def index_all_blocks(
    blocks: DataFrame,
    plans: DataFrame,
    headers: DataFrame,
    last_id: Column,
    now: Column,
) -> DataFrame:
    """Run `index_blocks` on a full table. Blocks below the planned heights match no header and skip the shuffle."""
    joined = blocks.join(plans, "chain_id", "left")
    is_affected = expr("(number >= first_height) IS TRUE")
    affected, below = (
        joined.filter(condition).select(*blocks.columns)
        for condition in (is_affected, ~is_affected)
    )
    indexed = index_blocks(affected, plans, headers, last_id, now)
    return indexed.unionByName(
        index_blocks(below, plans, headers.limit(0), last_id, now)
    )


def index_all_transfers(
    transfers: DataFrame, plans: DataFrame, decoded: DataFrame, now: Column
) -> DataFrame:
    """Run `index_transfers` on a full table.

    A canonical transfer with no `reorg_detected_at` and outside the rollback range is unchanged even if upserted
    again. Only its key is shuffled, to prevent a duplicate insert.
    """
    is_settled = """is_canonical IS TRUE AND reorg_detected_at IS NULL
        AND (block_number > ancestor OR block_number >= clash_at) IS NOT TRUE"""
    flagged = transfers.join(plans, "chain_id", "left").selectExpr(
        *transfers.columns, f"{is_settled} AS is_settled"
    )
    value_columns = (name for name in transfers.columns if name not in TRANSFER_KEY)
    masked = flagged.withColumns(
        {name: expr(f"IF(is_settled, NULL, {name})") for name in value_columns}
    )
    indexed = index_transfers(masked, plans, decoded, now).filter(
        "is_settled IS NOT TRUE"
    )
    return indexed.unionByName(flagged.filter("is_settled")).drop("is_settled")


def unprocessed_ranges(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each chain's range from `low` (last processed height + 1, else lowest fetched) to `high` (the tip)."""
    fetched = headers.groupBy("chain_id").agg(
        expr("min(number) AS lowest"), expr("max(number) AS high")
    )
    return fetched.join(last_processed(blocks), "chain_id", "left").selectExpr(
        "chain_id", "coalesce(last_processed + 1, lowest) AS low", "high"
    )


def assess_unprocessed_blocks(blocks: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """Classify each unprocessed canonical block by whether it can be marked as processed.

    Blocks above the last processed block are skipped, since marking them would advance the resume point. Blocks
    with missing or malformed logs are also skipped, since marking them could hide missing transfers.
    """
    unprocessed = materialize_lookup(
        blocks.filter("is_canonical AND processed_at IS NULL").select("id", *BLOCK_KEY)
    )
    outcome = """CASE
        WHEN (number <= last_processed) IS NOT TRUE THEN 'left_to_restart' WHEN has_all_logs THEN 'finished'
        WHEN NOT has_all_logs THEN 'logs_incomplete' ELSE 'logs_missing' END"""
    return (
        unprocessed.join(pin(last_processed(blocks)), "chain_id", "left")
        .join(
            log_completeness(filter_raw_logs_by_blocks(raw_logs, unprocessed)),
            BLOCK_KEY,
            "left",
        )
        .selectExpr("id", "chain_id", "number", "hash", f"{outcome} AS outcome")
    )


def save_as_processed(
    blocks: DataFrame, headers: DataFrame, last_id: Column, now: Column
) -> DataFrame:
    """Upsert one header per height and mark the upserted blocks as processed."""
    upserted = mutations.upsert_blocks(blocks, headers, last_id, now)
    return mutations.mark_processed(upserted, "action != 'untouched'", now).drop(
        "action"
    )


def _roll_back(
    upserted: DataFrame, height: str, plans: DataFrame, now: Column
) -> DataFrame:
    """Mark rows non-canonical if they are above `ancestor` and were not upserted, or are at or above `clash_at`.

    Adds the plan's columns. Rows that are already rolled back keep their timestamp, so reruns are idempotent.
    """
    is_orphaned = (
        f"{height} > ancestor AND action = 'untouched' OR {height} >= clash_at"
    )
    return mutations.mark_non_canonical(
        upserted.join(plans, "chain_id", "left"),
        f"({is_orphaned}) AND is_canonical IS NOT FALSE",
        now,
    )


def _compare_hashes(blocks: DataFrame, node_headers: DataFrame) -> DataFrame:
    """Flag which hashes exist and match per height: node header, child's parent hash and canonical block."""
    hashes = node_headers.selectExpr(
        "chain_id",
        "stack(2, number, hash, 'header', number - 1, parent_hash, 'child') AS (number, hash, witness)",
    ).unionByName(
        blocks.filter("is_canonical").selectExpr(*BLOCK_KEY, "'block' AS witness")
    )
    sources = ("header", "child", "block")
    return (
        hashes.groupBy(*BLOCK_KEY)
        .agg(*(expr(f"bool_or(witness = '{name}') AS {name}") for name in sources))
        .groupBy(*HEIGHT_KEY)
        .agg(
            *(expr(f"bool_or({name}) AS has_{name}") for name in sources),
            expr("bool_or(header AND block) AS header_is_stored"),
            expr("bool_or(child AND block) AS child_on_block"),
            expr("bool_or(child AND header) AS child_on_header"),
            expr("max(IF(header AND block, hash, NULL)) AS agreed_hash"),
        )
    )


def _search_ancestors(
    start_heights: DataFrame, comparison: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Search down from each chain's `top`, adding the `search` status and, if it is 'found', the `ancestor`.

    The search stops at the first height that is not a header/block hash mismatch. The depth limit bounds the
    collected list of mismatches. `extra_aggs` are additional aggregates over the chain's rows in `comparison`.
    """
    is_mismatch = "is_searched AND has_header AND has_block AND NOT header_is_stored"
    summary = (
        comparison.join(start_heights.select("chain_id", "top"), "chain_id")
        .withColumn(
            "is_searched", expr(f"number BETWEEN top - {MAX_REORG_DEPTH} AND top")
        )
        .groupBy("chain_id")
        .agg(
            expr(f"collect_list(IF({is_mismatch}, number, NULL)) AS mismatches"),
            expr("max(IF(is_searched AND header_is_stored, number, NULL)) AS agreed"),
            expr(
                "max(IF(is_searched AND has_header AND NOT has_block, number, NULL)) AS unstored"
            ),
            *extra_aggs,
        )
    )
    return start_heights.join(summary, "chain_id", "left").selectExpr(
        "*",
        "coalesce(array_max(array_except(sequence(top - array_size(mismatches), top), mismatches)), top) AS walk_end",
        f"""CASE
            WHEN walk_end = agreed THEN 'found'
            WHEN walk_end < 0 THEN 'no_ancestor'
            WHEN top - walk_end > {MAX_REORG_DEPTH} THEN 'too_deep'
            WHEN walk_end = unstored THEN 'block_missing'
            ELSE 'header_missing' END AS search""",
        "IF(search = 'found', walk_end, NULL) AS ancestor",
    )
