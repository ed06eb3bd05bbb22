import random
from fractions import Fraction
from itertools import combinations

import pytest

from chainlake.llm import jaccard_join, shingle_sets
from chainlake.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.support import documents, fold, generate_words, split_words
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    monkeypatch.setattr(jaccard_join, "BLOCK_POSTINGS", 3)
    monkeypatch.setattr(shingle_sets, "CHUNK_BYTES", 20_000)


def extract_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(fold(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(
    rows: list[tuple], width: int, threshold: str
) -> list[tuple[int, int, int, int]]:
    shingles = {doc_id: extract_shingles(text, width) for doc_id, text in sorted(rows)}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    pairs = (
        (a, b, overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in pairs if pair[2] >= Fraction(threshold) * pair[3]]


def reference_cluster_roots(
    rows: list[tuple], width: int, threshold: str
) -> dict[int, int]:
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, *_ in brute_force_similar_pairs(rows, width, threshold):
        low, high = sorted((roots[a], roots[b]))
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    return roots


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate clusters in which each text is an edit of an earlier one, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_words(rng, 40)
    for length in [1, 3, 4, 5, 9, 24, 30, 45, 60, 90, 150]:
        cluster = [generate_words(rng, length) + boilerplate * (length % 2)]
        for _ in range(14):
            words = list(rng.choice(cluster))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(3)] = generate_words(
                rng, rng.randrange(4)
            )
            cluster.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in cluster]
    long_text = " ".join(generate_words(rng, 20_000))
    long_word = "w" * 40
    texts += [
        None,
        "",
        " \n",
        "",
        "One Two",
        "one  two",
        "É",
        "é",
        "a " * 50,
        "A a a a a a",
        "a\xa0b",
        "a b",
    ]
    texts += [
        long_text,
        f"{long_text} end",
        f"{long_word}1",
        f"{long_word}2",
        f"{long_word.upper()}1",
        "x",
        "x\0",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (2, "0.6")])
def test_groups_match_connected_components_of_similar_pairs(
    spark, small_blocks, width, threshold
):
    rows = generate_near_duplicates(width)
    roots = reference_cluster_roots(rows, width, threshold)
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), width, float(threshold)).drop(
            "text_key"
        ),
        [
            dict(
                doc_id=n,
                n_shingles=len(extract_shingles(text, width)),
                component_id=roots[n],
            )
            for n, text in rows
        ],
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (1, "1")])
def test_candidate_filters_have_no_false_negatives(
    spark, small_blocks, width, threshold
):
    rows = generate_near_duplicates(width)
    deduplicated_rows = [
        (doc_id, text)
        for text, doc_id in {text: n for n, text in reversed(rows)}.items()
    ]
    actual = similar_pairs(documents(spark, rows), width, float(threshold))
    assert sorted(actual.collect()) == brute_force_similar_pairs(
        deduplicated_rows, width, threshold
    )


def test_large_near_duplicate_group_verifies_few_pairs_without_repeats(spark):
    base = generate_words(random.Random(0), 150)
    rows = [
        (n, " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]]))
        for n in range(1200)
    ]
    join = jaccard_join.PrefixJoin(documents(spark, rows), 4, 0.85)
    assert [
        tuple(row)
        for row in join.components().groupBy("root").count().drop("root").collect()
    ] == [(1200,)]
    assert join.verified.count() == join.verified.distinct().count() < 5 * 1200


def test_verification_count_grows_subquadratically_for_templated_texts(
    spark, record_property
):
    rng, verified_counts = random.Random(0), []
    variant_counts = [8 if i % 25 == 12 else 1 for i in range(300)]
    rows = [
        (n, " ".join(f"w{i}/{rng.randrange(k)}" for i, k in enumerate(variant_counts)))
        for n in range(2000)
    ]
    for count in (2000, 1000):
        join = jaccard_join.PrefixJoin(documents(spark, rows[:count]), 4, 0.85)
        members = join.members.join(join.components(), "node", "left").selectExpr(
            "doc_id", "coalesce(root, node) root"
        )
        verified_counts.append(join.verified.count())
    record_property("verified", verified_counts)
    assert verified_counts[0] < 3 * verified_counts[1] < 15_000
    actual = members.selectExpr("doc_id", "min(doc_id) OVER (PARTITION BY root)")
    assert dict(actual.collect()) == reference_cluster_roots(rows[:1000], 4, "0.85")


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(1)
    first, second, third = (" ".join(generate_words(rng, 80)) for _ in range(3))
    expected = [(1, first), (1, second), (None, third), (5, ""), (6, None)]
    docs = documents(
        spark,
        [
            *expected,
            (1, first),
            (2, f"{first} more"),
            (None, second),
            (None, third),
            (5, ""),
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs), collect_rows(documents(spark, expected))
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []
