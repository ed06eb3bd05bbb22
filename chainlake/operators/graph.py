"""Graph algorithms over accounts, with canonical transfers as edges. Mints and burns are excluded."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from chainlake.functions.hexes import ZERO_ADDRESS
from chainlake.operators.settings import get_watched_addresses
from chainlake.operators.tokens import canonical_transfers, explode_legs
from chainlake.primitives.contraction import connected_components
from chainlake.sources.scratch import materialize, materialize_lookup

# To limit skew, a hub's outgoing links are salted across tasks, in adjacency lists of about this size.
LINKS_PER_SALT = 2048

_ITERATIONS_PER_CHECKPOINT = 5
# Virtual vertex for the uniformly distributed score: teleportation, plus dangling nodes (accounts that never send).
_POOL_NODE_ID = -1


def _filter_account_transfers(transfers: DataFrame) -> DataFrame:
    return canonical_transfers(transfers).filter(
        f"from_address != to_address AND from_address != '{ZERO_ADDRESS}' AND to_address != '{ZERO_ADDRESS}'"
    )


def account_components(transfers: DataFrame) -> DataFrame:
    """Return each account's connected `component`, identified by its lowest address, and the component's size."""
    edges = _filter_account_transfers(transfers).selectExpr(
        "from_address AS a", "to_address AS b"
    )
    components = materialize(
        connected_components(edges).selectExpr("node AS account", "root AS component")
    )
    sizes = components.groupBy("component").agg(expr("count(*) AS component_size"))
    return components.join(materialize_lookup(sizes), "component").select(
        "account", "component", "component_size"
    )


def account_pagerank(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank with links weighted by transfer count. Scores sum to 1.

    Accounts are assigned integer ids up front, so each iteration is a join on narrow rows and a sum. The uniformly
    distributed score is routed through a virtual vertex, which avoids a global aggregation in each iteration.
    """
    edges = materialize(
        _filter_account_transfers(transfers)
        .groupBy("from_address", "to_address")
        .count()
    )
    accounts = materialize(
        explode_legs(edges)
        .groupBy("account")
        .agg(
            expr("sum(IF(is_credit, count, 0)) AS received_count"),
            expr("sum(IF(is_credit, 0, count)) AS sent_count"),
            expr(f"int(count_if(NOT is_credit) div {LINKS_PER_SALT} + 1) AS salts"),
        )
        .withColumn("vertex", monotonically_increasing_id())
    )
    account_count, dangling_count = accounts.selectExpr(
        "greatest(count(*), 1)", "count_if(sent_count = 0)"
    ).first()
    pool_salts = account_count // LINKS_PER_SALT + 1
    transitions = _build_transition_matrix(
        edges, accounts, account_count, pool_salts, damping
    )

    pool_score = (
        1 - damping + damping * dangling_count / account_count
    ) / account_count
    scores = accounts.select(
        "vertex", "salts", lit(1 / account_count).alias("score")
    ).union(
        accounts.sparkSession.range(1, numPartitions=1).select(
            lit(_POOL_NODE_ID), lit(pool_salts), lit(pool_score)
        )
    )
    for iteration in range(1, iterations + 1):
        scores = (
            scores.selectExpr(
                "vertex AS source", "explode(sequence(0, salts - 1)) AS salt", "score"
            )
            .join(transitions, ["source", "salt"])
            .selectExpr("score", "inline(targets)")
            .groupBy("vertex", "salts")
            .agg(expr("sum(score * weight) AS score"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores)
    return accounts.join(scores, "vertex").select(
        "account", "score", "received_count", "sent_count"
    )


def _build_transition_matrix(
    edges: DataFrame, accounts: DataFrame, size: int, pool_salts: int, damping: float
) -> DataFrame:
    """Build the transition matrix as one adjacency list of weighted `targets` per `source` and `salt`.

    The pool vertex runs one iteration ahead: it is credited when a dangling node receives score, not when that
    node would redistribute it.
    """
    account_edges = (
        edges.join(accounts.alias("sender"), expr("from_address = sender.account"))
        .join(accounts.alias("receiver"), expr("to_address = receiver.account"))
        .selectExpr(
            "sender.vertex AS source",
            "pmod(hash(receiver.vertex), sender.salts) AS salt",
            "receiver.vertex",
            "receiver.salts",
            f"{damping}D * count / sender.sent_count AS weight",
            "receiver.sent_count = 0 AS is_dead_end",
        )
    )
    pool_edges = accounts.selectExpr(
        f"{_POOL_NODE_ID}",
        f"pmod(hash(vertex), {pool_salts})",
        "vertex",
        "salts",
        "1D",
        "sent_count = 0",
    )
    pool_weight = f"sum(weight * IF(is_dead_end, 1, {1 - damping}D)) / {size}"
    pool_target = f"struct({_POOL_NODE_ID}L AS vertex, {pool_salts} AS salts, {pool_weight} AS weight)"
    targets = expr(
        f"array_append(collect_list(struct(vertex, salts, weight)), {pool_target}) AS targets"
    )
    return materialize(
        account_edges.union(pool_edges).groupBy("source", "salt").agg(targets)
    )


def trace_flagged_transfers(
    transfers: DataFrame, watch_list: DataFrame, max_hops: int = 4
) -> DataFrame:
    """Return the accounts reachable from a flagged account through time-ordered transfers of the same token.

    Any transfer that follows a later arrival also follows the earliest one, so each hop keeps only the earliest
    arrival per account and token, and paths are never enumerated.
    """
    join_keys = ["account", "token_address", "chain_id"]
    flagged_accounts = get_watched_addresses(watch_list, "flagged", "account")
    edges = _filter_account_transfers(
        transfers.filter("token_address != '' AND value != '0'")
    ).selectExpr(
        "chain_id",
        "token_address",
        "from_address AS account",
        "to_address",
        "struct(block_number, log_index) AS place",
    )

    def get_earliest_arrivals(traversed_edges: DataFrame) -> DataFrame:
        receivers = traversed_edges.groupBy(
            col("to_address").alias("account"), "token_address", "chain_id"
        )
        return receivers.agg(expr("min(place) AS arrival")).join(
            flagged_accounts, "account", "left_anti"
        )

    frontiers = [
        get_earliest_arrivals(edges.join(flagged_accounts, "account", "left_semi"))
    ]
    while len(frontiers) < max_hops:
        frontiers[-1] = materialize(frontiers[-1])
        frontiers.append(
            get_earliest_arrivals(
                edges.join(frontiers[-1], join_keys).filter("place > arrival")
            )
        )
    frontiers_with_hops = (
        frontier.withColumn("hops", lit(hops))
        for hops, frontier in enumerate(frontiers, start=1)
    )
    return (
        reduce(DataFrame.unionByName, frontiers_with_hops)
        .groupBy("chain_id", "token_address", "account")
        .agg(
            expr("min(hops) AS hops"), expr("min(arrival.block_number) AS first_block")
        )
    )
