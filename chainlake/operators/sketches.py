"""Approximate aggregations using bounded-size sketches, for queries whose exact result would shuffle too much data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, hll_sketch_agg, lit, pmod, xxhash64

from chainlake.operators.monitoring import HAS_DURATION
from chainlake.operators.tokens import (
    IS_NONZERO_ACCOUNT,
    canonical_transfers,
    explode_legs,
    with_day,
)
from chainlake.primitives.keyed import semi_join, allow_skew_join
from chainlake.primitives.ranges import fan_out_join
from chainlake.sources.scratch import materialize

# 2^13 registers give a standard error of about 1.2%. Small sets are counted exactly.
HLL_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A MinHash signature has this many slots, which gives similarities a standard error below 0.01.
SIGNATURE_SLOTS = 4096
# Two sets of similarity s collide in an LSH band with probability about s^3: at 0.3, 99% of pairs collide in some band.
BANDS = 256
BAND_USERS = 3


def active_accounts(
    transfers: DataFrame, blocks: DataFrame, days: int = 7
) -> DataFrame:
    """Estimate distinct accounts per token and day, and over the trailing `days` by merging the daily HLL sketches."""
    # Each window partition holds one row per day, regardless of the token's transfer volume.
    trailing_window = (
        f"OVER (PARTITION BY token_address ORDER BY day RANGE {days - 1} PRECEDING)"
    )
    return (
        explode_legs(
            with_day(
                canonical_transfers(transfers.filter("token_address != ''")), blocks
            )
        )
        .groupBy("token_address", "day")
        .agg(
            expr("count_if(is_credit) AS transfer_count"),
            hll_sketch_agg("account", HLL_BITS).alias("sketch"),
        )
        .selectExpr(
            "token_address",
            "day",
            "transfer_count",
            "hll_sketch_estimate(sketch) AS active_day",
            f"hll_sketch_estimate(hll_union_agg(sketch) {trailing_window}) AS active_week",
        )
    )


def latency_quantiles(events: DataFrame) -> DataFrame:
    """Estimate median and tail latencies per chain, for block processing and for successful calls to each RPC method."""
    return (
        events.filter(
            f"{HAS_DURATION} AND (kind = 'processed' OR kind = 'rpc_ok' AND operation IS NOT NULL)"
        )
        .selectExpr(
            "event_id",
            "chain_id",
            "IF(kind = 'processed', kind, operation) AS stage",
            "duration_s",
        )
        .distinct()
        .groupBy("chain_id", "stage")
        .agg(
            expr("count(*) AS sample_count"),
            expr("max(duration_s) AS max_seconds"),
            expr(
                f"percentile_approx(duration_s, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p95",
            "quantiles[2] AS p99",
        )
    )


def find_heavy_hitters(raw_logs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the contracts that emit at least `min_share` of all received logs.

    Map-side aggregation already reduces each task to one row per contract, so the estimates are in fact exact.
    """
    addresses = raw_logs.filter("address IS NOT NULL").selectExpr(
        "lower(address) AS address"
    )
    return (
        addresses.groupBy("address")
        .agg(expr("count(*) AS estimated_count"))
        .withColumn("total_count", addresses.groupBy().count().scalar())
        .filter(f"estimated_count >= total_count * {min_share}")
    )


def token_overlap(
    transfers: DataFrame, min_users: int = 10, min_similarity: float = 0.225
) -> DataFrame:
    """Find token pairs whose user sets have a high Jaccard similarity. Pairs at 0.3 or above are rarely missed.

    Each user is hashed to one signature slot, which keeps the minimum hash (one-permutation MinHash). The fraction
    of two tokens' non-empty slots that match estimates their similarity. Users are read only to build signatures,
    so all later work is bounded per token. Tokens with identical signatures, such as spam airdropped to the same
    accounts, are grouped into a *family*, which is compared as a unit and only with families that share an LSH bucket.
    """
    tokens = materialize(_minhash_signatures(transfers).filter(f"users >= {min_users}"))
    families = materialize(
        tokens.groupBy("family").agg(
            expr("count(*) AS members"),
            expr("min(users) AS fewest"),
            expr("max(users) AS most"),
            expr("any_value(signature) AS signature"),
        )
    )
    matching_slots = "size(array_intersect(a.signature.lowest, b.signature.lowest))"
    filled_slots = "size(array_union(a.signature.slot, b.signature.slot))"
    cross_family = (
        _candidate_pairs(families)
        .join(families.alias("a"), expr("family_a = a.family"))
        .join(families.alias("b"), expr("family_b = b.family"))
        .selectExpr(
            "family_a", "family_b", f"{matching_slots} / {filled_slots} AS similarity"
        )
    )
    same_family = families.filter("members > 1").selectExpr(
        "family AS family_a", "family AS family_b", "1D AS similarity"
    )
    return _expand_token_pairs(
        materialize(
            cross_family.union(same_family).filter(f"similarity >= {min_similarity}")
        ),
        tokens,
    )


def _minhash_signatures(transfers: DataFrame) -> DataFrame:
    """Return each `token` with its `users` count, its sparse MinHash `signature` and the signature's hash as `family`."""
    return (
        explode_legs(canonical_transfers(transfers.filter("token_address != ''")))
        .filter(IS_NONZERO_ACCOUNT)
        .selectExpr("token_address AS token", "account")
        .distinct()
        .selectExpr("token", "xxhash64(account) AS user")
        .groupBy(
            "token", pmod("user", lit(SIGNATURE_SLOTS)).cast("short").alias("slot")
        )
        .agg(expr("min(user) AS lowest"), expr("count(*) AS users"))
        .groupBy("token")
        .agg(
            expr("sum(users) AS users"),
            expr("sort_array(collect_list(struct(slot, lowest))) AS signature"),
        )
        .withColumn("family", xxhash64("signature"))
    )


def _candidate_pairs(families: DataFrame) -> DataFrame:
    """Generate candidate family pairs using locality-sensitive hashing (LSH).

    Each band uses its own hash to rank the non-empty slots and split them into `BAND_USERS` groups. The bucket key
    hashes the user in the first slot of each group. Families collide only if they share that many distinct users,
    so a single wallet that uses every token produces no pairs.
    """
    minhash_exprs = (
        f"min_by(lowest, IF(pmod(rank, {BAND_USERS}) = {group}, rank, NULL))"
        for group in range(BAND_USERS)
    )
    bands = materialize(
        families.selectExpr("family", "fewest", "most", "inline(signature)")
        .selectExpr("*", f"explode(sequence(1, {BANDS})) AS number")
        .withColumn("rank", xxhash64("number", "slot"))
        .groupBy("family", "fewest", "most", "number")
        .agg(array(*map(expr, minhash_exprs)).alias("firsts"))
        .filter("forall(firsts, first -> first IS NOT NULL)")
        .selectExpr("family", "fewest", "most", "xxhash64(number, firsts) AS band")
    )
    shared_bands = materialize(
        semi_join(bands, bands.groupBy("band").count().filter("count > 1"), ["band"])
    )
    left, right = (
        shared_bands.toDF(f"family_{side}", f"fewest_{side}", f"most_{side}", "band")
        for side in "ab"
    )
    return (
        fan_out_join(left, right, ["band"], "family_a")
        .filter(
            "family_a < family_b AND greatest(fewest_a, fewest_b) <= 4 * least(most_a, most_b)"
        )
        .select("family_a", "family_b")
        .distinct()
    )


def _expand_token_pairs(family_pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Expand each family pair, including self-pairs, into the corresponding token pairs."""
    tokens_a, tokens_b = (
        tokens.selectExpr(f"family AS family_{side}", f"struct(token, users) AS {side}")
        for side in "ab"
    )
    return (
        fan_out_join(
            materialize(family_pairs.join(tokens_a, "family_a")),
            tokens_b,
            ["family_b"],
            "a",
        )
        .filter("family_a != family_b OR a.token < b.token")
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high", "similarity")
        .selectExpr(
            "low.token token_a",
            "high.token token_b",
            "low.users users_a",
            "high.users users_b",
            "similarity",
        )
    )
