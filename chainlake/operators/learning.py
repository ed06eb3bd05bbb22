"""Train lightweight models and score large tables.

Each training set is first aggregated into distinct weighted points, so the optimizer iterates over thousands
of rows regardless of the number of examples. Scoring is a projection over the full table.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, expr, greatest, lit, log1p

from chainlake.functions.hexes import ZERO_ADDRESS
from chainlake.functions.times import epoch_micros, hour_start
from chainlake.operators.headers import competing_blocks
from chainlake.operators.monitoring import HAS_DURATION
from chainlake.operators.reads import canonical_by_height
from chainlake.operators.tokens import (
    IS_NONZERO_ACCOUNT,
    account_usage,
    canonical_transfers,
)
from chainlake.primitives.keyed import allow_skew_join
from chainlake.sources.schemas import TRANSFER_COLUMNS, TRANSFER_HEIGHT_KEY
from chainlake.sources.scratch import materialize, materialize_lookup, pin

# Every fifth height is held out of training for model evaluation.
HOLDOUT_INTERVAL = 5
# Standard outlier threshold for robust z-scores (Iglewicz and Hoaglin).
ANOMALY_THRESHOLD = 3.5

# Weight of the global prior, in bursts, when smoothing per-token burst quartiles.
_PRIOR_BURSTS = 10
_SEED = 7
_SEEDING_COPIES = 4096
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def _fit(
    estimator: Estimator, points: DataFrame, features: Sequence[str]
) -> PipelineModel | None:
    """Fit the estimator on weighted points. Return None if there are no points."""
    points = materialize(points)
    if points.isEmpty():
        return None
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            estimator,
        ]
    ).fit(points)


def predict_durations(events: DataFrame, transfers: DataFrame) -> DataFrame:
    """Predict the processing time of held-out blocks as a fixed cost plus a cost per transfer.

    The regression is fitted to the median duration per transfer count, making it robust to stalls. Variance
    grows with the transfer count, so larger counts get lower weights.
    """
    transfer_counts = transfers.groupBy(
        col("block_number").alias("height"), "chain_id"
    ).count()
    examples = materialize(
        events.filter(f"kind = 'processed' AND height IS NOT NULL AND {HAS_DURATION}")
        .select("event_id", "chain_id", "height", "duration_s")
        .distinct()
        .join(allow_skew_join(transfer_counts), ["height", "chain_id"], "left")
        .join(pin(transfers.select("chain_id").distinct()), "chain_id", "left_semi")
        .selectExpr(
            "event_id",
            "chain_id",
            "height",
            "coalesce(count, 0) AS transfer_count",
            "duration_s",
        )
    )
    medians = (
        examples.filter(f"height % {HOLDOUT_INTERVAL} != 0")
        .groupBy("transfer_count")
        .agg(
            expr("percentile_approx(duration_s, 0.5) AS label"),
            expr("count(*) / pow(1 + transfer_count, 2) AS weight"),
        )
    )
    model = _fit(
        LinearRegression(weightCol="weight", solver="normal", regParam=1e-9),
        medians,
        ["transfer_count"],
    )
    held_out = examples.filter(f"height % {HOLDOUT_INTERVAL} = 0")
    predictions = (
        model.transform(held_out)
        if model
        else held_out.withColumn("prediction", lit(0.0))
    )
    return predictions.selectExpr(
        *examples.columns, "greatest(prediction, 0) AS predicted_s"
    )


def predict_replacements(headers: DataFrame) -> DataFrame:
    """Predict each held-out block's replacement probability (`risk`) from features known when it was first seen.

    The first block seen at a height is scored by its arrival delay. Later competing blocks are inherently
    delayed, so they get a separate base rate.
    """
    delay = greatest(epoch_micros("received_at") / 1e6 - col("unix_time"), lit(0))
    features = ["is_challenger", "lateness", "lateness_squared"]
    examples = materialize(
        competing_blocks(headers)
        .withColumn("delay", delay)
        .selectExpr(
            "chain_id",
            "number",
            "hash",
            "NOT is_current AS was_replaced",
            "NOT is_first AS is_challenger",
            "IF(is_first, rint(20 * log1p(delay)) / 20, 0) AS lateness",
            "lateness * lateness AS lateness_squared",
        )
    )
    points = (
        examples.filter(f"number % {HOLDOUT_INTERVAL} != 0")
        .groupBy(*features, expr("double(was_replaced) AS label"))
        .count()
    )
    model = _fit(
        LogisticRegression(
            weightCol="count", family="binomial", regParam=1e-4, maxIter=15
        ),
        points,
        features,
    )
    held_out = examples.filter(f"number % {HOLDOUT_INTERVAL} = 0")
    scored = model.transform(held_out) if model else held_out
    risk = vector_to_array("probability")[1] if model else lit(0.0)
    return scored.select(
        "chain_id", "number", "hash", "was_replaced", risk.alias("risk")
    )


def segment_accounts(transfers: DataFrame, num_segments: int = 8) -> DataFrame:
    """Cluster accounts with k-means on their log-scaled sent, received and token counts."""
    usage = materialize(account_usage(transfers).filter(IS_NONZERO_ACCOUNT))
    features = {
        f"log_{name}": log1p(name)
        for name in ("sent_count", "received_count", "token_count")
    }
    featurized = usage.withColumns(features)
    kmeans = KMeans(
        k=num_segments,
        weightCol="weight",
        predictionCol="segment",
        seed=_SEED,
        maxIter=15,
        tol=0.01,
    )
    # Spark ignores weights when initializing centroids, so split high-weight points into lower-weight copies.
    copies = ceil(
        col("count") * _SEEDING_COPIES / usage.groupBy().count().scalar()
    ).cast("int")
    points = featurized.groupBy(*features).count().withColumn("copies", copies)
    weights = expr("explode(array_repeat(count / copies, copies))")
    model = _fit(kmeans, points.withColumn("weight", weights), list(features))
    segmented = (
        model.transform(featurized)
        if model
        else featurized.withColumn("segment", lit(0))
    )
    return segmented.select(*usage.columns, "segment")


def score_anomalies(
    transfers: DataFrame, blocks: DataFrame, min_history: int = 20
) -> DataFrame:
    """Score each canonical transfer of a known token against that token's baseline.

    `amount_score` is the robust z-score of the amount's order of magnitude. `burst_score` is the robust z-score
    of the sender's log-scaled transfer count for that token and hour. Burst quartiles are shrunk toward the global
    quartiles, more strongly for tokens with few bursts, so spam airdrops of new tokens are also detected.
    `anomaly` is the anomaly type, or null. Amounts are only flagged for tokens with at least `min_history` transfers.
    """
    digits = "trim(LEADING '0' FROM value)"
    featurized = materialize(
        canonical_transfers(
            transfers.filter(r"token_address != '' AND value RLIKE r'\A[0-9]+\z'")
        )
        .join(canonical_by_height(blocks, "block_time"), TRANSFER_HEIGHT_KEY, "left")
        .select(
            *TRANSFER_COLUMNS,
            hour_start("block_time").alias("hour"),
            expr(
                f"coalesce(length({digits}) + log10(double(concat('0.', {digits}))), 0) AS magnitude"
            ),
        )
    )
    burst_key = ["from_address", "token_address", "hour"]
    bursts = materialize(
        featurized.filter("hour IS NOT NULL")
        .groupBy(*burst_key)
        .agg(expr("count(*) AS burst_size"))
    )
    amount_stats = featurized.groupBy("token_address").agg(
        _quartiles("magnitude", "amounts"), expr("count(*) AS history")
    )
    shrinkage = f"(own, overall) -> (seen * own + {_PRIOR_BURSTS} * overall) / (seen + {_PRIOR_BURSTS})"
    burst_stats = (
        bursts.groupBy("token_address")
        .agg(_quartiles("log2(burst_size)", "of_token"), expr("count(*) AS seen"))
        .withColumn(
            "of_all", bursts.agg(_quartiles("log2(burst_size)", "of_all")).scalar()
        )
        .selectExpr(
            "token_address", f"zip_with(of_token, of_all, {shrinkage}) AS bursts"
        )
    )
    anomaly = f"""CASE
        WHEN amount_score > {ANOMALY_THRESHOLD} AND history >= {min_history}
            THEN IF(from_address = '{ZERO_ADDRESS}', 'huge_mint', 'huge_transfer')
        WHEN burst_score > {ANOMALY_THRESHOLD} THEN 'burst' END"""
    return (
        featurized.join(bursts.filter("burst_size > 1"), burst_key, "left")
        .withColumn(
            "burst_size", expr("IF(hour IS NULL, NULL, coalesce(burst_size, 1))")
        )
        .join(
            materialize_lookup(amount_stats.join(burst_stats, "token_address", "left")),
            "token_address",
        )
        .selectExpr(
            *TRANSFER_COLUMNS,
            f"{_robust_score('magnitude', 'amounts', min_spread=0.5)} AS amount_score",
            "burst_size",
            f"{_robust_score('log2(burst_size)', 'bursts', min_spread=1.0)} AS burst_score",
            f"{anomaly} AS anomaly",
        )
    )


def _quartiles(measure: str, alias: str) -> Column:
    return expr(f"percentile_approx({measure}, array(0.25, 0.5, 0.75)) AS {alias}")


def _robust_score(measure: str, quartiles: str, min_spread: float) -> str:
    spread = (
        f"greatest(({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR}, {min_spread})"
    )
    return f"({measure} - {quartiles}[1]) / {spread}"
