import math

import numpy as np
import pyarrow as pa
import pytest

from chainlake.llm import impact_search
from chainlake.llm.impact_search import build_index, quantize_embeddings, search


def vector_table(vectors: np.ndarray, min_score: int | None = None) -> pa.Table:
    values = pa.array(vectors.tolist(), pa.list_(pa.int32()))
    floors = pa.array([min_score] * len(vectors), pa.int64())
    return pa.table(
        {
            "vec_id": range(len(vectors)),
            "vector": values,
            "shard": [0] * len(vectors),
            "floor": floors,
        }
    )


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            n: sum(x * y for x, y in zip(vectors[query_id], other))
            for n, other in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return sorted(results)


@pytest.mark.parametrize(
    ("spread", "density"), [(0.7, 1), (8, 1), (1000, 0.1), (5e7, 1)]
)
def test_shard_returns_exact_top_k_at_any_magnitude(spread, density):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(0, spread, (600, 12)) * (rng.random((600, 12)) < density)
    ).astype(int)
    shard = impact_search.Shard.load(impact_search.index_shard(vector_table(vectors)))
    matches = shard.best_matches(vector_table(vectors[:40]), 5, skip_own_id=True)
    actual = [
        (query, rank, n, score)
        for hits in matches
        for rank, (query, n, score) in enumerate(hits.T.tolist(), 1)
    ]
    assert sorted(actual) == brute_force_top_k(
        dict(enumerate(vectors.tolist())), list(range(40)), 5
    )


def test_query_terminates_early_when_highest_impact_tier_determines_top_k():
    vectors = np.random.default_rng(0).integers(-2, 3, (500, 8))
    vectors[:6] = 15
    shard = impact_search.Shard.load(impact_search.index_shard(vector_table(vectors)))
    for tier in shard.tiers[1:]:
        tier.segments.append("reading this would fail")
    (hits,) = shard.best_matches(vector_table(vectors[:1]), 5, skip_own_id=True)
    assert hits[1].tolist() == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("floor", "ids"), [(8 * 15 * 15, [0, 1]), (8 * 15 * 15 + 1, [])]
)
def test_min_score_is_inclusive_and_allows_early_termination_with_fewer_than_k_matches(
    floor, ids
):
    vectors = np.random.default_rng(0).integers(-2, 3, (500, 8))
    vectors[:2] = 15
    shard = impact_search.Shard.load(impact_search.index_shard(vector_table(vectors)))
    for tier in shard.tiers[1:]:
        tier.segments.append("reading this would fail")
    (hits,) = shard.best_matches(vector_table(vectors[:1], floor), 5, skip_own_id=False)
    assert hits[1].tolist() == ids


@pytest.mark.parametrize(
    ("blocks", "shards", "tasks", "panels", "stacks"),
    [(1, 1, 8, 1, 1), (16, 500, 8, 1, 8), (40, 1, 8, 8, 1), (611, 8112, 4000, 39, 127)],
)
def test_tiling_replicates_index_only_to_bound_panel_size_or_use_idle_tasks(
    blocks, shards, tasks, panels, stacks
):
    assert impact_search.tiling(blocks, shards, tasks) == (panels, stacks)


@pytest.mark.parametrize("tiles", [None, (1, 1), (3, 2), (50, 1)])
def test_edge_case_vectors_match_brute_force_across_shards_and_blocks(
    spark, monkeypatch, tiles
):
    if tiles:
        monkeypatch.setattr(impact_search, "tiling", lambda *_: tiles)
    monkeypatch.setattr(impact_search, "WAVE_GROWTH", 3)
    monkeypatch.setattr(impact_search, "BLOCK_VECTORS", 25)
    embeddings = dict(
        enumerate(np.random.default_rng(1).normal(0, 0.3, (90, 6)).tolist())
    )
    embeddings |= {n: embeddings[3] for n in range(90, 120)}
    embeddings |= {
        -3: [0.0] * 6,
        120: [],
        123: [0.5, -0.5],
        126: [0.25] * 300,
        129: [1e6, -1e6],
    }
    invalid_embeddings = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    rows = [
        *embeddings.items(),
        *enumerate(invalid_embeddings, 201),
        (None, [1.0]),
        (6, embeddings[6]),
        (123, [-9.0]),
    ]
    vectors = quantize_embeddings(
        spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>"), 8
    )
    actual = search(
        build_index(vectors), vectors.filter("vec_id % 3 = 0"), 7, skip_own_id=True
    )
    quantized = {
        n: [math.floor(8 * x) for x in embedding] for n, embedding in embeddings.items()
    }
    assert sorted(actual.collect()) == brute_force_top_k(
        quantized, [n for n in quantized if n % 3 == 0], 7
    )


def test_large_magnitude_vectors_are_included_when_scores_do_not_overflow(spark):
    embeddings = {0: [1.0, 0.0], 1: [4e7, 0.0], 2: [0.5, 0.0], 20: [0.0, 4e7]}
    embeddings |= {40: [0.0, 0.0, 1e16], 41: [0.0, 1.0, 0.02]}
    vectors = quantize_embeddings(
        spark.createDataFrame(
            embeddings.items(), "vec_id LONG, embedding ARRAY<DOUBLE>"
        ),
        64,
    )
    actual = search(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20, skip_own_id=True
    )
    quantized = {
        n: [math.floor(64 * x) for x in embedding]
        for n, embedding in embeddings.items()
    }
    assert sorted(actual.collect()) == brute_force_top_k(quantized, [0, 20, 40], 20)


def test_int64_overflow_raises_instead_of_dropping_vectors(spark):
    vectors = np.full((2, 3), 2**31 - 1)
    shard = impact_search.Shard.load(impact_search.index_shard(vector_table(vectors)))
    with pytest.raises(OverflowError):
        list(shard.best_matches(vector_table(vectors), 1, skip_own_id=True))
    with pytest.raises(Exception, match="too large for 64 bits"):
        quantize_embeddings(
            spark.sql("SELECT 1 AS vec_id, array(1e30D) AS embedding"), 64
        )


@pytest.mark.parametrize("count", [0, 2])
def test_returns_all_vectors_when_fewer_than_k(spark, count):
    embeddings = spark.range(count).selectExpr(
        "id AS vec_id", "array(0D) AS embedding", "1 AS vector", "2 AS shard"
    )
    vectors = quantize_embeddings(embeddings, 64)
    actual = search(build_index(vectors), vectors, 20)
    assert sorted(actual.collect()) == [
        (query, n + 1, n, 0) for query in range(count) for n in range(count)
    ]
