"""Fork resolution over block parent links: the canonical chain and its orphaned branches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainlake.operators.headers import competing_blocks, distinct_blocks
from chainlake.primitives.contraction import mark_ancestors, with_tree_roots
from chainlake.sources.scratch import pin

_CHAIN_ORDER = ["chain_id", "number"]
_LINK_COLUMNS = (
    "concat_ws(':', chain_id, number, hash) AS node",
    "concat_ws(':', chain_id, number - 1, parent_hash) AS parent",
)


def resolve_canonical_chain(headers: DataFrame) -> DataFrame:
    """Assign each block a `state` by following parent links from its chain's head.

    Blocks on that path are 'canonical', others at the same heights are 'orphaned', and those below it are 'unreached'.
    """
    heads = pin(
        headers.groupBy("chain_id").agg(expr("max(struct(number, seq)) AS head"))
    )
    nodes = (
        distinct_blocks(headers)
        .join(heads, "chain_id")
        .selectExpr(
            *_CHAIN_ORDER,
            "hash",
            "parent_hash",
            *_LINK_COLUMNS,
            "head.number - number AS depth",
            "last_seq = head.seq AS is_marked",
        )
    )
    marked_nodes = mark_ancestors(nodes, _CHAIN_ORDER)
    min_canonical_heights = pin(
        marked_nodes.filter("is_marked")
        .groupBy("chain_id")
        .agg(expr("min(number) AS walk_end"))
    )
    return marked_nodes.join(min_canonical_heights, "chain_id").selectExpr(
        *_CHAIN_ORDER,
        "hash",
        "parent_hash",
        "CASE WHEN is_marked THEN 'canonical' WHEN number >= walk_end THEN 'orphaned' ELSE 'unreached' END AS state",
        "IF(is_marked, depth, NULL) AS confirmations",
    )


def find_orphaned_branches(headers: DataFrame) -> DataFrame:
    """Return one row per tree of blocks that are no longer current, with its size, leaf count and lifetime."""
    orphaned_blocks = competing_blocks(headers).filter("NOT is_current")
    nodes = orphaned_blocks.selectExpr(
        *_CHAIN_ORDER, "hash", "first_seen", "last_seen", *_LINK_COLUMNS
    )
    return (
        with_tree_roots(nodes, _CHAIN_ORDER)
        .groupBy("root", "chain_id")
        .agg(
            expr("min(number) AS root_number"),
            expr("min_by(hash, number) AS root_hash"),
            expr("count(*) AS block_count"),
            expr("max(number) - min(number) + 1 AS length"),
            expr(
                "count(*) - count(DISTINCT IF(node = root, NULL, parent)) AS leaf_count"
            ),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
        .drop("root")
    )
