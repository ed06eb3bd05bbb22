"""Range filters and range joins on an integer position column, using only equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

from chainlake.primitives.keyed import semi_join, allow_skew_join
from chainlake.primitives.running import span_bits_for
from chainlake.sources import layout
from chainlake.sources.files import estimate_input_bytes
from chainlake.sources.scratch import materialize, pin

# Sentinel upper bound for an open-ended range of heights, ids or timestamps.
MAX_POSITION = 2**63 - 1

ALWAYS_PUSHED_RANGES = 32
MAX_PUSHED_RANGES = 1024
REQUESTS_PER_SALT = 1024

_BYTES_PER_PUSHED_RANGE = 128 << 20
_RANGE_CHUNK_SIZE = 4096
_BUCKET_BITS = 4
_LEVEL_BITS = 6
_PAGE_CHUNK_BITS = 8


def within_ranges(
    df: DataFrame, ranges: DataFrame, key: str, position: str
) -> DataFrame:
    """Keep rows whose `position` is between their key's `low` and `high`, inclusive.

    `ranges` must have one row per integer key. It is pushed down as a predicate so the scan can skip files and
    pages. If `df` has the position's partition columns, partitions are pruned too and those columns are dropped.
    A large predicate takes seconds to plan, so this falls back to a join if there are too many ranges for the
    table's size.
    """
    ranges = ranges.filter("low <= high").select(key, "low", "high")
    if (filtered := _try_filter_by_ranges(df, ranges, key, position)) is not None:
        return filtered
    df = df.drop(*layout.HEIGHT_PARTITIONS)
    return (
        df.join(pin(ranges), key)
        .filter(f"{position} BETWEEN low AND high")
        .select(*df.columns)
    )


def prune_to_ranges(df: DataFrame, ranges: DataFrame, height: str) -> DataFrame:
    """Prune a scan before a join, using any number of height ranges per chain. Rows outside them may remain.

    Ranges spanning the same buckets are merged. If there are still too many, each chain gets one bounding range.
    """
    ranges = ranges.filter("low <= high")
    bounds = (expr("min(low) AS low"), expr("max(high) AS high"))
    merged = ranges.groupBy(
        "chain_id", *map(layout.height_bucket, ("low", "high"))
    ).agg(*bounds)
    if (
        filtered := _try_filter_by_ranges(
            df, merged.select("chain_id", "low", "high"), "chain_id", height
        )
    ) is not None:
        return filtered
    return within_ranges(
        df, ranges.groupBy("chain_id").agg(*bounds), "chain_id", height
    )


def bounding_ranges(df: DataFrame, key: str, position: str) -> DataFrame:
    """Return each key's minimum and maximum position as a range, for `within_ranges`."""
    return df.groupBy(key).agg(
        expr(f"min({position}) AS low"), expr(f"max({position}) AS high")
    )


def point_ranges(df: DataFrame, height: str) -> DataFrame:
    """Return a single-height range for each row, for `prune_to_ranges`."""
    return df.selectExpr("chain_id", f"{height} AS low", f"{height} AS high")


def _try_filter_by_ranges(
    df: DataFrame, ranges: DataFrame, key: str, position: str
) -> DataFrame | None:
    max_ranges = min(
        ALWAYS_PUSHED_RANGES + estimate_input_bytes(df) // _BYTES_PER_PUSHED_RANGE,
        MAX_PUSHED_RANGES,
    )
    collected_ranges = sorted(map(tuple, ranges.dropna().take(max_ranges + 1)))
    if len(collected_ranges) > max_ranges:
        return None
    if layout.HEIGHT_BUCKET in df.columns:
        bucket_size = layout.HEIGHTS_PER_BUCKET
        bucket_ranges = [
            (chain, low // bucket_size, high // bucket_size)
            for chain, low, high in collected_ranges
        ]
        df = df.filter(
            _build_range_predicate(bucket_ranges, *layout.HEIGHT_PARTITIONS)
        ).drop(*layout.HEIGHT_PARTITIONS)
    return df.filter(_build_range_predicate(collected_ranges, key, position))


def _build_range_predicate(
    ranges: list[tuple[int, int, int]], key: str, position: str
) -> str:
    """Build a SQL predicate nested as a binary search over the sorted keys, to reduce comparisons per row."""
    if not ranges:
        return "false"
    middle = len(ranges) // 2
    value, low, high = ranges[middle]
    if len(ranges) == 1:
        return f"{key} = {value} AND {position} >= {low} AND {position} <= {high}"
    lower, upper = (
        _build_range_predicate(half, key, position)
        for half in (ranges[:middle], ranges[middle:])
    )
    return f"({key} <= {ranges[middle - 1][0]} AND {lower} OR {key} >= {value} AND {upper})"


def expand_ranges(ranges: DataFrame, position: str) -> DataFrame:
    """Explode each range to one row per position in [`low`, `high`], chunking and repartitioning wide ranges first."""
    chunks = ranges.filter("low <= high").withColumn(
        "low", expr(f"explode(sequence(low, high, {_RANGE_CHUNK_SIZE}))")
    )
    positions = expr(
        f"explode(sequence(low, least(high, low + {_RANGE_CHUNK_SIZE - 1})))"
    )
    return chunks.repartition("low").withColumn(position, positions).drop("low", "high")


def fan_out_join(
    requests: DataFrame, df: DataFrame, on: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join `requests` to `df`, salting the join keys that have many requests.

    Adaptive query execution splits partitions by input size, so it misses skew caused by join fan-out.
    A hot key's requests are therefore salted by a hash of `salt_by`, and its rows in `df` are replicated once
    per salt. The number of salts scales with the request count. Other keys are not replicated.
    """
    salt_counts = allow_skew_join(
        requests.groupBy(*on).agg(
            expr(f"ceil(count(*) / {REQUESTS_PER_SALT}) AS _salts")
        )
    )
    salted = requests.join(salt_counts, list(on)).withColumn(
        "_salt", expr(f"pmod(xxhash64({salt_by}), _salts)")
    )
    replicated = df.join(salt_counts, list(on)).withColumn(
        "_salt", expr("explode(sequence(0L, _salts - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"])
        .drop("_salt")
    )


def bucket_of(position: str) -> Column:
    """Return the bucket containing `position`, as used by `covered_buckets`. Each bucket holds 16 positions."""
    return shiftright(position, _BUCKET_BITS).alias("bucket")


def covered_buckets(
    ranges: DataFrame, points: DataFrame, key: Sequence[str], position: str
) -> DataFrame:
    """Return one row per range [`low`, `high`] and overlapping `bucket` that contains a point with the same key.

    Each range is split into at most 65 cells sized to its width, and each non-empty bucket is replicated for
    every cell size. The cost therefore scales with the data, even for a range that spans all 64-bit integers.
    """
    first = f"shiftright(low, {_BUCKET_BITS})"
    last = f"shiftright(high, {_BUCKET_BITS})"
    cells = (
        ranges.filter("low <= high")
        .withColumn(
            "_shift",
            expr(
                f"int((length(bin({last} - {first})) - 1) div {_LEVEL_BITS}) * {_LEVEL_BITS}"
            ),
        )
        .withColumn(
            "_cell",
            expr(
                f"explode(sequence(shiftright({first}, _shift), shiftright({last}, _shift)))"
            ),
        )
    )
    point_buckets = (
        points.select(*key, bucket_of(position))
        .distinct()
        .withColumn(
            "_shift", expr(f"explode(sequence(0, {63 - _BUCKET_BITS}, {_LEVEL_BITS}))")
        )
        .withColumn("_cell", expr("shiftright(bucket, _shift)"))
    )
    matched = cells.join(point_buckets, ["_cell", "_shift", *key]).filter(
        f"bucket BETWEEN {first} AND {last}"
    )
    return matched.drop("_cell", "_shift")


def paginate(
    requests: DataFrame, df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return, for each request (`request_id`, `page_offset`, `page_limit`), a page of its key's rows in `order`.

    `position` is the row's 1-based index within the page. The first `order` column must be an integer. Row counts
    per span of that column locate each page, so only the spans that overlap a requested page are sorted.
    """
    span_key = [*key, "_span"]
    partition_by = f"PARTITION BY {', '.join(key)}"
    spanned = df.withColumn("_span", shiftright(order[0], span_bits_for(df)))
    span_offset = expr(f"sum(count) OVER ({partition_by} ORDER BY _span) - count")
    spans = materialize(
        spanned.groupBy(*span_key).count().withColumn("_before", span_offset)
    )

    def explode_chunks(ranges: DataFrame, first_rank: str, last_rank: str) -> DataFrame:
        chunks = f"sequence(shiftright({first_rank}, {_PAGE_CHUNK_BITS}), shiftright({last_rank}, {_PAGE_CHUNK_BITS}))"
        return ranges.withColumn("_chunk", expr(f"explode({chunks})"))

    pages = (
        requests.selectExpr(
            "request_id", *key, "bigint(page_offset) AS _skipped", "page_limit"
        )
        .join(
            allow_skew_join(spans.groupBy(*key).agg(expr("sum(count) AS size"))),
            list(key),
        )
        .filter("page_limit > 0 AND _skipped >= 0 AND _skipped < size")
        .selectExpr(
            "request_id",
            *key,
            "_skipped",
            "least(_skipped + page_limit, size) AS _last",
        )
    )
    page_chunks = materialize(explode_chunks(pages, "_skipped + 1", "_last"))
    matched_spans = semi_join(
        explode_chunks(spans, "_before + 1", "_before + count"),
        page_chunks,
        [*key, "_chunk"],
    )
    ranked = (
        spanned.join(matched_spans.select(*span_key, "_before").distinct(), span_key)
        .withColumn(
            "_rank",
            expr(
                f"_before + row_number() OVER ({partition_by}, _span ORDER BY {', '.join(order)})"
            ),
        )
        .withColumn("_chunk", shiftright("_rank", _PAGE_CHUNK_BITS))
    )
    return (
        fan_out_join(page_chunks, ranked, [*key, "_chunk"], "request_id")
        .filter("_rank > _skipped AND _rank <= _last")
        .selectExpr("request_id", "int(_rank - _skipped) AS position", *df.columns)
    )
