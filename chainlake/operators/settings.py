"""Look up per-chain settings and watch list addresses."""

from pyspark.sql import DataFrame

DEFAULT_DEPTH = 12

# Alert condition on the `lag` column, which holds the distance to the chain tip.
IS_LAGGING = "lag > 2 * safe_depth"


def with_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Add `start_block`, `ingestion_depth` and `safe_depth`. Unset depths fall back to `DEFAULT_DEPTH`."""
    return df.join(settings, "chain_id", "left").selectExpr(
        *df.columns,
        "start_block",
        f"bigint(coalesce(ingestion_depth, {DEFAULT_DEPTH})) AS ingestion_depth",
        f"bigint(coalesce(safe_depth, {DEFAULT_DEPTH})) AS safe_depth",
    )


def get_watched_addresses(
    watch_list: DataFrame, reason: str, output_col: str
) -> DataFrame:
    """Return the lowercased addresses watched for `reason`, as `output_col`. The result may contain duplicates."""
    return watch_list.filter(watch_list.reason == reason).selectExpr(
        f"lower(address) AS {output_col}"
    )
