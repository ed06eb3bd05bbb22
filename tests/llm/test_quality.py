import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from chainlake.llm import quality
from chainlake.llm.factorization import FactorizationMachine, SparseRows
from chainlake.llm.labels import training_sample
from chainlake.llm.quality import fit_quality_model
from chainlake.llm.words import word_hashes
from tests.llm.support import documents, fold, labels, generate_words, split_words


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(0, 0.4, (20, 5)).astype(np.float32))
    rows = SparseRows(
        rng.permutation(20)[:12],
        rng.normal(size=12).astype(np.float32),
        np.array([0, 1, 5, 12]),
    )
    for i, prediction in enumerate(model.predict(rows)):
        features, values, _ = rows.take(np.array([i]))
        terms = model.parameters[features] * values[:, None]
        logit = (
            0.3
            + terms[:, 0].sum()
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
        assert prediction == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-6)


def test_model_learns_word_metadata_interactions(spark):
    """The same word predicts opposite labels in the two sources, which a linear model cannot learn."""
    rng = random.Random(0)
    topics = [["recipe"] * 6, ["verse"] * 6]
    texts = (
        " ".join(rng.sample(generate_words(rng, 14) + topics[n % 2], 20))
        for n in range(400)
    )
    docs = documents(
        spark,
        [(n, text, ["cooking", "poetry"][n // 2 % 2]) for n, text in enumerate(texts)],
    )
    true_labels = {n: int(n % 2 == n // 2 % 2) for n in range(400)}
    model = fit_quality_model(
        docs, labels(spark, list(true_labels.items())[:300]), [col("source")]
    )
    held_out = docs.filter("doc_id >= 300").select("doc_id", model.score()).collect()
    assert sum(round(score) == true_labels[doc_id] for doc_id, score in held_out) >= 95


def test_scoring_handles_edge_case_rows_and_uses_full_text(spark):
    rng = random.Random(1)
    # Every other text is deliberately corrupted for the test.
    rows = [
        (
            n,
            (" " if n % 2 else "### ").join(
                generate_words(rng, rng.randrange(20, 200))
            ),
        )
        for n in range(100)
    ]
    clean = " ".join(generate_words(rng, 30_000))
    edge_cases = [
        (100, None),
        (101, ""),
        (None, "語"),
        (1, rows[1][1]),
        (102, clean),
        (103, clean + "### junk" * 200_000),
    ]
    docs = documents(spark, rows + edge_cases)
    labels_df = labels(
        spark,
        [*((n, n % 2) for n in range(100)), (3, 1), (100, None), (None, 1), (999, 0)],
    )
    scored_rows = docs.select(
        "doc_id", fit_quality_model(docs, labels_df).score()
    ).collect()
    scores = dict(scored_rows)
    assert (
        len(scored_rows) == 106
        and len(set(scored_rows)) == 105
        and all(0 <= score <= 1 for _, score in scored_rows)
    )
    assert scores[100] == scores[101] and scores[103] < 0.3 < scores[102]


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    docs = documents(spark, [(1, "one"), (2, None)])
    model = fit_quality_model(docs, labels(spark, marks))
    assert [row[0] for row in docs.select(model.score()).collect()] == pytest.approx(
        [score, score]
    )
    assert documents(spark, []).select(model.score()).collect() == []


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(spark, [(n // 2, f"text {n}") for n in range(20)])
    labels_df = labels(
        spark, [(0, 0), (0, 1), (1, 7), (2, None), *((n, 1) for n in range(3, 500))]
    )
    assert sorted(
        row.doc_id for row in training_sample(docs, labels_df, 7).collect()
    ) == list(range(3, 10))
    assert training_sample(docs, labels_df, 4).count() == 4


@pytest.mark.parametrize("count", [7, 40_000])
def test_fit_uses_every_example_equally_often(monkeypatch, count):
    batch_features = []
    original_gradients = FactorizationMachine._gradients

    def spy_gradients(model, rows, batch_labels):
        batch_features.append(rows.features)
        return original_gradients(model, rows, batch_labels)

    monkeypatch.setattr(FactorizationMachine, "_gradients", spy_gradients)
    examples = SparseRows(
        np.arange(count), np.ones(count, np.float32), np.arange(count + 1)
    )
    FactorizationMachine.fit(examples, np.arange(count) % 2, count, rank=2)
    (epochs,) = set(np.bincount(np.concatenate(batch_features), minlength=count))
    assert epochs >= 3


def reference_features(text: str | None) -> tuple[list[float], dict[int, float]]:
    """Return the text statistics and the feature value for each word hash bucket."""
    text_bytes = (text or "").encode()
    words = split_words(fold(text))
    bucket_counts = Counter(
        int(word_hashes(pa.array([word]))[0][0]) >> 64 - quality.WORD_HASH_BITS
        for word in words
    )
    repeat_counts = [sum(a == b for a, b in pairwise(words))]
    for ngram_size in (2, 5):
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        repeat_counts.append(len(ngrams) - len(set(ngrams)))
    concentration = sum(
        (count / len(words)) ** 2 for count in bucket_counts.values()
    ) - 1 / max(len(words), 1)
    statistics = [
        *(
            math.sqrt(
                sum(byte in byte_class for byte in text_bytes) / (len(text_bytes) + 20)
            )
            for byte_class in quality._BYTE_CLASSES
        ),
        math.log1p(len(words)),
        math.log(len(bucket_counts) + 2, len(words) + 2),
        math.sqrt(max(concentration, 0)),
        *(count / (len(words) + 5) for count in repeat_counts),
    ]
    return statistics, {
        bucket: math.sqrt(count / len(words)) for bucket, count in bucket_counts.items()
    }


def test_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        rng.choice([" ", "\n", "!? É9 ", " $$ Ba "]).join(generate_words(rng, n % 30))
        for n in range(80)
    ] + [None]
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs, labels(spark, ((n, int("$" not in texts[n])) for n in range(50)))
    )
    train_stats = np.array([reference_features(text)[0] for text in texts[:50]])
    for doc_id, score in docs.select("doc_id", model.score()).collect():
        statistics, word_features = reference_features(texts[doc_id])
        scaled = (
            np.clip(statistics, train_stats.min(0), train_stats.max(0))
            - train_stats.mean(0)
        ) / np.maximum(train_stats.std(0), 0.1)
        features = dict(enumerate(scaled)) | {
            quality._WORD_FEATURE_OFFSET + bucket: value
            for bucket, value in word_features.items()
        }
        terms = [
            model.machine.parameters[feature] * value
            for feature, value in features.items()
        ]
        interaction_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        logit = model.machine.bias + sum(term[0] for term in terms) + interaction_sum
        assert score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-4)
