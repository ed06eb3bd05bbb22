"""Exact top-k integer inner product search, using score-at-a-time traversal of an impact-ordered index.

The index is split into shards of bounded size. A component's *impact* is its value divided by the shard's
quantization step and rounded, and a *segment* is the posting list for one impact in one dimension. A query block
scans a shard's segments in descending order of absolute impact and accumulates partial scores. Cauchy-Schwarz bounds
each vector's remaining contribution, so vectors that cannot reach the top k are safely pruned. Once few candidates
remain, the query terminates early and they are rescored exactly.

Every query block is searched against every shard, in waves of increasing size. A query's k-th best score from
earlier waves is its minimum score (`floor`) in the next. This allows earlier pruning, and shards only emit matches
that reach it, so the number of rows to rank grows with the number of waves rather than the number of shards.

Each wave is partitioned into *tiles*. A tile's task buffers a *panel* of query blocks and streams through a group of
shards. Each shard is therefore shuffled once per panel rather than once per block, and each query once per group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from chainlake.llm import ragged
from chainlake.primitives.keyed import union_by_name
from chainlake.sources.scratch import materialize
from chainlake.sources.store import empty_frame

# Approximate size limits for a shard or query block, in vectors and in components. The tighter limit applies.
BLOCK_VECTORS = 8192
BLOCK_COMPONENTS = 1 << 21
MAX_IMPACT = 15
# Each wave multiplies the total number of shards searched by this factor.
WAVE_GROWTH = 8
# Maximum query blocks per panel, equivalent to 256 MB of components.
BLOCKS_PER_PANEL = 16
# Maximum shards per group, which limits the work lost when a task fails.
SHARDS_PER_GROUP = 64

_QUERY_BATCH_SIZE = 256
# A query terminates early once at most 1 / _RESCORE_DIVISOR of the vectors remain candidates.
_RESCORE_DIVISOR = 16
# Relative tolerance added to score bounds, well above float32 rounding error.
_SAFETY_MARGIN = 1e-5
# Sums that could reach this magnitude use arbitrary-precision integers.
_OVERFLOW_THRESHOLD = 2.0**62
_INDEX_SCHEMA = """shard BIGINT, ids ARRAY<BIGINT>, vectors ARRAY<ARRAY<BIGINT>>, step BIGINT,
    segments ARRAY<STRUCT<impact: INT, dimension: INT, postings: ARRAY<INT>>>"""
_MATCHES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each `embedding` to an integer `vector` using floor(scale * x), with one row per `vec_id`.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. A scaled component with
    magnitude 2^62 or more raises an error. Duplicate ids keep the lexicographically greatest vector. Other columns
    are ignored, and empty input produces empty output.
    """
    scaled = f"{float(scale)}D * CAST(x AS DOUBLE)"
    component = f"IF(abs({scaled}) < {_OVERFLOW_THRESHOLD}D, floor({scaled}), raise_error('a component is too large for 64 bits'))"
    valid_rows = embeddings.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    vectors = valid_rows.selectExpr(
        "CAST(vec_id AS BIGINT)", f"transform(embedding, x -> {component}) AS vector"
    )
    return materialize(vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def build_index(vectors: DataFrame) -> DataFrame:
    """Index the output of `quantize_embeddings`, one row per shard. It can be saved as Parquet and searched later."""
    shards = vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(_block_count(vectors)))
    )
    return materialize(shards.groupBy("shard").applyInArrow(index_shard, _INDEX_SCHEMA))


def search(
    index: DataFrame, queries: DataFrame, k: int, *, skip_own_id: bool = False
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` is output from `quantize_embeddings`. Ties are broken by ascending id. If there are fewer than `k`
    vectors, all are returned. Shorter vectors are zero-padded. `skip_own_id` excludes the vector with the same id as
    the query. A match whose score overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    shard_count = (index.agg(F.max("shard")).first()[0] or 0) + 1
    block_count = _block_count(queries)
    parallelism = index.sparkSession.sparkContext.defaultParallelism

    def search_wave(top_k: DataFrame, wave: range) -> DataFrame:
        shards = index.filter(col("shard").between(wave[0], wave[-1]))
        min_scores = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        wave_queries = queries.select("vec_id", "vector").join(
            min_scores, "vec_id", "left"
        )
        tiles = _build_tiles(
            wave_queries, shards, *tiling(block_count, len(wave), parallelism)
        )
        matches = tiles.mapInArrow(
            lambda rows: _search_tile(rows, k, skip_own_id), _MATCHES_SCHEMA
        ).union(top_k.drop("rank"))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    top_k, wave = empty_frame(
        index.sparkSession, f"{_MATCHES_SCHEMA}, rank INT"
    ), range(1)
    while wave.stop < shard_count:
        top_k = materialize(search_wave(top_k, wave))
        wave = range(wave.stop, min(wave.stop * WAVE_GROWTH, shard_count))
    return search_wave(top_k, wave)


def tiling(blocks: int, shard_count: int, parallelism: int) -> tuple[int, int]:
    """Return the panel and shard group counts: the fewest the size limits allow, raised to use `parallelism`."""
    panel_count = max(
        math.ceil(blocks / BLOCKS_PER_PANEL),
        min(blocks, math.ceil(parallelism / shard_count)),
    )
    return panel_count, max(
        math.ceil(shard_count / SHARDS_PER_GROUP),
        min(shard_count, math.ceil(parallelism / panel_count)),
    )


def _build_tiles(
    queries: DataFrame, shards: DataFrame, panel_count: int, group_count: int
) -> DataFrame:
    """Build one partition per `tile`, holding its panel's queries (null `shard`) followed by its group's shards."""
    panel_id = f"pmod(xxhash64(vec_id), {panel_count})"
    group_id = f"shard % {group_count}"
    query_tiles = expr(
        f"explode(sequence({panel_id}, {panel_id} + {panel_count * (group_count - 1)}, {panel_count}))"
    )
    shard_tiles = expr(
        f"explode(sequence({group_id} * {panel_count}, {group_id} * {panel_count} + {panel_count - 1}))"
    )
    rows = union_by_name(
        queries.withColumn("tile", query_tiles), shards.withColumn("tile", shard_tiles)
    )
    return rows.repartitionById(
        panel_count * group_count, col("tile").cast("int")
    ).sortWithinPartitions("shard")


def _search_tile(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    query_blocks = []
    for batch in batches:
        if query_count := batch["shard"].null_count:
            query_blocks.append(
                pa.table(batch.select(["vec_id", "vector", "floor"])[:query_count])
            )
        for row_index in range(query_count, len(batch)):
            shard = Shard.load(pa.table(batch.slice(row_index, 1)))
            for query_block in query_blocks:
                if matches := list(shard.best_matches(query_block, k, skip_own_id)):
                    yield pa.record_batch(
                        list(np.hstack(matches)), names=["query_id", "vec_id", "score"]
                    )


def _block_count(vectors: DataFrame) -> int:
    row_count, width = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    return max(row_count // BLOCK_VECTORS, row_count * width // BLOCK_COMPONENTS) + 1


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    values, offsets = ragged.from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _quantize_impacts(matrix: np.ndarray, step: int) -> np.ndarray:
    return (matrix + step // 2) // step


def index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(rows["vector"])
    step = max(-(-int(np.abs(matrix).max(initial=0)) // MAX_IMPACT), 1)
    impacts_by_dimension = _quantize_impacts(matrix, step).T
    dimensions, postings = (
        indices.astype(np.int32) for indices in np.nonzero(impacts_by_dimension)
    )
    impacts = impacts_by_dimension[dimensions, postings].astype(np.int32)
    order = np.lexsort((impacts, -np.abs(impacts)))
    impacts = impacts[order]
    dimensions = dimensions[order]
    postings = postings[order]
    starts = np.flatnonzero(
        np.diff(impacts, prepend=0) | np.diff(dimensions, prepend=0)
    )
    posting_lists = ragged.to_lists(postings, np.append(starts, len(postings)))
    segments = pc.make_struct(
        impacts[starts],
        dimensions[starts],
        posting_lists,
        field_names=["impact", "dimension", "postings"],
    )

    def to_single_row(values: pa.Array) -> pa.ListArray:
        return ragged.to_lists(values, np.array([0, len(values)]))

    return pa.table(
        {
            "shard": rows["shard"][:1],
            "ids": to_single_row(rows["vec_id"].combine_chunks()),
            "vectors": to_single_row(rows["vector"].combine_chunks()),
            "step": [step],
            "segments": to_single_row(segments),
        }
    )


@dataclass(frozen=True)
class _Tier:
    """The segments scanned between two pruning passes, and each vector's residual norm after them."""

    segments: list[tuple[int, int, np.ndarray]]
    unseen_norms: np.ndarray


@dataclass(frozen=True)
class Shard:
    ids: np.ndarray
    vectors: np.ndarray
    step: int
    tiers: list[_Tier]

    @classmethod
    def load(cls, row: pa.Table) -> "Shard":
        """Load a shard from an index row, starting a new tier each time the absolute impact halves."""
        vectors = _to_matrix(row["vectors"][0].values)
        step = row["step"][0].as_py()
        impacts, dimensions, posting_lists = row["segments"][0].values.flatten()
        postings, offsets = ragged.from_lists(posting_lists)
        segments = list(
            zip(
                impacts.to_pylist(),
                dimensions.to_pylist(),
                np.split(postings.astype(int), offsets[1:-1]),
            )
        )
        quantized = _quantize_impacts(vectors, step)
        margins = _SAFETY_MARGIN * np.linalg.norm(vectors, axis=1)
        tiers = []
        for bits in range(MAX_IMPACT.bit_length(), 0, -1):
            residuals = vectors - step * np.where(
                np.abs(quantized) >> (bits - 1), quantized, 0
            )
            tier_segments = [
                segment for segment in segments if abs(segment[0]).bit_length() == bits
            ]
            tiers.append(
                _Tier(
                    tier_segments,
                    (np.linalg.norm(residuals, axis=1) + margins).astype(np.float32),
                )
            )
        return cls(row["ids"][0].values.to_numpy(), vectors, step, tiers)

    def best_matches(
        self, query_block: pa.Table, k: int, skip_own_id: bool
    ) -> Iterator[np.ndarray]:
        """Yield each query's top `k` matches in this shard as an array with three rows: query id, vector id and score.

        Scores below the query's `floor`, if set, are dropped. Equal scores are kept, as they may win the id tie-break.
        """
        for batch in query_block.to_batches(_QUERY_BATCH_SIZE):
            query_ids = batch["vec_id"].to_numpy()
            queries = _to_matrix(batch["vector"], self.vectors.shape[1])
            if (
                np.abs(queries).sum(axis=1, dtype=float).max()
                * (MAX_IMPACT + 1)
                * self.step
                >= _OVERFLOW_THRESHOLD
            ):
                queries = queries.astype(object)
            min_scores = batch["floor"].fill_null(np.iinfo(np.int64).min).to_numpy()
            for query_index, candidates in self._possible_members(
                queries, min_scores, min(k + skip_own_id, len(self.ids))
            ):
                if skip_own_id:
                    candidates = candidates[
                        self.ids[candidates] != query_ids[query_index]
                    ]
                scores = self.vectors[candidates] @ queries[query_index]
                top_k = np.argsort(-scores, kind="stable")[
                    : min(k, np.count_nonzero(scores >= min_scores[query_index]))
                ]
                matches = (
                    np.full(len(top_k), query_ids[query_index]),
                    self.ids[candidates[top_k]],
                    scores[top_k].astype(np.int64),
                )
                yield np.stack(matches)

    def _possible_members(
        self, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidates per query, guaranteed to cover its top `k` at or above its minimum score, including ties."""
        max_score = MAX_IMPACT * int(np.abs(queries).sum(axis=1).max())
        partial_scores = np.zeros(
            (len(self.ids), len(queries)), np.min_scalar_type(-max_score - 1)
        )
        active = np.arange(len(queries))
        for tier in self.tiers:
            weights = np.ascontiguousarray(queries[active].T, partial_scores.dtype)
            for impact, dimension, postings in tier.segments:
                partial_scores[postings] += impact * weights[dimension]
            is_candidate = self._prove(
                queries[active], min_scores[active], partial_scores, tier, k
            )
            is_done = is_candidate.sum(axis=1) <= max(
                k, len(self.ids) // _RESCORE_DIVISOR
            )
            is_done |= tier is self.tiers[-1]
            yield from zip(active[is_done], map(np.flatnonzero, is_candidate[is_done]))
            if is_done.all():
                return
            active = active[~is_done]
            partial_scores = partial_scores.compress(~is_done, axis=1)

    def _prove(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        partial_scores: np.ndarray,
        tier: _Tier,
        k: int,
    ) -> np.ndarray:
        """Return a mask of the vectors whose score upper bound reaches each query's pruning threshold.

        The threshold is the greater of the query's minimum score and the lowest exact score in its estimated top `k`.
        """
        estimates = np.ascontiguousarray(partial_scores.T, np.float32) * np.float32(
            self.step
        )
        top_k = np.argpartition(estimates, -k, axis=1)[:, -k:]
        thresholds = (
            np.einsum("qkd,qd->qk", self.vectors[top_k], queries)
            .min(axis=1)
            .clip(min_scores)
            .astype(np.float32)
        )
        query_norms = np.linalg.norm(queries.astype(float), axis=1).astype(np.float32)
        return (
            estimates + np.outer(query_norms, tier.unseen_norms) >= thresholds[:, None]
        )
