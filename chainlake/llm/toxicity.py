"""A lexicon-based toxicity classifier that tolerates misspellings and down-weights quotations.

Spark mines the lexicon from labelled documents: the words that indicate toxicity, each with an edit distance that
still separates toxic from clean documents. Toxic documents that these terms do not cover, such as those in a rare
language, are mined separately in a second pass. Logistic regression over the context-weighted matches then gives
the score. Scoring is a single pass over the full texts, with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    length,
    lit,
    log1p,
    make_valid_utf8,
    min_by,
    tanh,
)

from chainlake.llm import ragged, words
from chainlake.llm.abuse_evidence import (
    AbuseScanner,
    ContextRules,
    TokenizedTexts,
    Term,
)
from chainlake.llm.documents import nest_documents, unnest_documents
from chainlake.llm.factorization import sigmoid
from chainlake.llm.fuzzy_lexicon import MAX_EDITS, MAX_TERM_CHARACTERS, LexiconTrie
from chainlake.llm.labels import training_sample
from chainlake.sources.scratch import materialize

# Minimum support: a term must occur in this fraction of a pass's deduplicated toxic texts, and in at least two.
MIN_TOXIC_SHARE = 0.004
# Minimum fraction of the examples containing a term that are toxic, for exact and for fuzzy matching.
MIN_PRECISION = 0.9
MIN_FUZZY_PRECISION = 0.7
# Significance threshold for the association between a term and the toxic label.
MIN_LOG_LIKELIHOOD_RATIO = 7.0

# Mean and variance of the Gaussian prior on the weights of `_feature_columns`, intercept first.
_PRIOR_WEIGHTS = (-4.0, 2.5, 1.0, 1.5)
_PRIOR_VARIANCE = 1.0
_EVIDENCE_PER_HUNDRED_WORDS = "100 * evidence.total / greatest(evidence.n_words, 25)"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity scorer that requires only a lexicon. `fit_toxicity_model` learns lexicon and weights from labels."""

    lexicon: Sequence[Term]
    rules: ContextRules = ContextRules()
    weights: Sequence[float] = _PRIOR_WEIGHTS

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add a `toxicity` score from 0 to 1 and its `evidence`: the matched terms and the number of quoted matches.

        Null or empty text scores like any other text without matches. The score depends only on the text, not the
        id, and empty input gives empty output. Existing `toxicity` and `evidence` columns are overwritten.
        """
        scanner = AbuseScanner(self.lexicon, self.rules)

        @arrow_udf(scanner.EVIDENCE)
        def scan_for_abuse(texts: pa.Array) -> pa.Array:
            return ragged.map_slices(scanner.scan, texts)

        logit = sum(
            float(weight) * feature
            for weight, feature in zip(self.weights, _feature_columns())
        )
        nested_docs = nest_documents(
            docs, evidence=scan_for_abuse(make_valid_utf8("text"))
        )
        return unnest_documents(
            nested_docs, toxicity=(1 + tanh(logit / 2)) / 2, evidence=col("evidence")
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[Term] = (),
    rules: ContextRules = ContextRules(),
    *,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    The lexicon contains `seed_terms` and every word that meets the thresholds in either mining pass, so its size is
    bounded only by the training data. Terms have 2 to 29 characters, the automaton's limit. See `training_sample` for
    duplicate and conflicting labels. Unless both classes are present, mining is skipped and only seed terms can match.
    """
    examples = training_sample(
        docs.select("doc_id", make_valid_utf8("text").alias("text")),
        labels,
        max_examples,
    )
    toxic_count, total_count = examples.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).first()
    if not 0 < toxic_count < total_count:
        return ToxicityModel(seed_terms, rules)
    lexicon = list(seed_terms)
    clean_freqs = materialize(_document_frequencies(examples.filter("label = 0")))
    deduplicated_toxic = materialize(
        _deduplicate_examples(examples.filter("label = 1"))
    )
    for _ in range(2):
        scored_toxic = ToxicityModel(lexicon, rules).apply(deduplicated_toxic)
        low_evidence_docs = materialize(
            scored_toxic.filter(f"{_EVIDENCE_PER_HUNDRED_WORDS} < 1").select("text")
        )
        min_support = max(2, math.ceil(MIN_TOXIC_SHARE * low_evidence_docs.count()))
        mined_terms = _mine_terms(
            _document_frequencies(low_evidence_docs), clean_freqs, min_support
        )
        lexicon = list({term.word: term for term in (*mined_terms, *lexicon)}.values())
    scored = ToxicityModel(lexicon, rules).apply(examples)
    sample = (
        scored.select("doc_id", "label", array(*_feature_columns()).alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = ragged.from_lists(sample["signals"])[0].reshape(total_count, -1)
    return ToxicityModel(
        lexicon, rules, _fit_logistic_regression(features, sample["label"].to_numpy())
    )


def max_edits_for(word: str) -> int:
    """Return the maximum edit distance for a word: 0 up to three characters, rising to 2 for six or more."""
    return min(max(len(word) // 2 - 1, 0), MAX_EDITS)


def _feature_columns() -> list[Column]:
    """Return the intercept column and log1p of the total, peak-window and per-hundred-words evidence."""
    return [
        lit(1.0),
        *(
            log1p(F.expr(expr))
            for expr in ("evidence.total", "evidence.peak", _EVIDENCE_PER_HUNDRED_WORDS)
        ),
    ]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, keeping a text only if it is the first, by id, to contain most of its 5-word shingles.

    All shingles are compared, since even two remaining copies of a text can turn all its rare words into terms.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in ragged.text_slices(batch["text"]):
                hashes, bounds = words.ngram_hashes(
                    *words.word_hashes(batch["text"][row_slice]), 5
                )
                distinct_hashes, _, bounds = ragged.distinct_per_row(
                    hashes.view(np.int64), bounds
                )
                row_indices = ragged.row_numbers(bounds)
                doc_ids = batch["doc_id"][row_slice].take(row_indices)
                shingle_counts = np.diff(bounds)[row_indices]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "size": shingle_counts,
                        "shingle": distinct_hashes,
                    }
                )

    schema = f"doc_id {examples.schema['doc_id'].dataType.simpleString()}, size BIGINT, shingle BIGINT"
    shingles = examples.select("doc_id", "text").mapInArrow(extract_shingles, schema)
    first_occurrences = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), min_by("size", "doc_id").alias("size")
    )
    unique_docs = (
        first_occurrences.groupBy("doc_id", "size").count().filter("2 * count > size")
    )
    return examples.join(unique_docs, "doc_id", "left_semi").select("text")


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the examples that contain each `word`, as `found`."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in ragged.text_slices(batch["text"]):
                tokenized = TokenizedTexts(batch["text"][row_slice])
                doc_counts = np.bincount(
                    ragged.distinct_per_row(tokenized.words, tokenized.bounds)[0]
                )
                yield pa.record_batch(
                    {"word": tokenized.dictionary, "found": doc_counts}
                )

    partial_counts = examples.select("text").mapInArrow(
        compute_partial_counts, "word STRING, found BIGINT"
    )
    return partial_counts.groupBy("word").agg(F.sum("found").alias("found"))


def _mine_terms(
    toxic_freqs: DataFrame, clean_freqs: DataFrame, min_support: int
) -> list[Term]:
    """Return the words significantly associated with the toxic label, each with its best-scoring edit distance.

    Where a larger edit distance would match benign words, high-precision variants are added as exact-match terms.
    """
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("found").alias("found")
    all_freqs = toxic_freqs.withColumn("toxic", col("found")).unionByName(
        clean_freqs.withColumn("toxic", lit(0))
    )
    counts = materialize(
        all_freqs.filter(length("word").between(2, MAX_TERM_CHARACTERS))
        .groupBy("word")
        .agg(*sum_exprs)
    )
    if (
        not 0
        < (
            base_rate := counts.selectExpr(
                "try_divide(sum(toxic), sum(found))"
            ).first()[0]
            or 0
        )
        < 1
    ):
        return []
    precision_filter = f"toxic >= {MIN_PRECISION} * found"
    weight_expr = "toxic / (found + 1) AS weight"
    candidates = counts.filter(f"toxic >= {min_support} AND {precision_filter}").select(
        "word"
    )
    variants = materialize(
        _find_variants(sorted(row.word for row in candidates.collect()), counts)
    )
    terms = materialize(
        variants.withColumn("edits", F.expr("explode(sequence(distance, max_edits))"))
        .groupBy("term", "edits")
        .agg(*sum_exprs)
        .withColumn("surprise", _log_likelihood_ratio(base_rate))
        .filter(
            f"toxic >= {MIN_FUZZY_PRECISION} * found AND surprise >= {MIN_LOG_LIKELIHOOD_RATIO}"
        )
        .groupBy("term")
        .agg(F.expr(f"max(struct(surprise, edits, {weight_expr})) AS best"))
        .select("term", "best.edits", "best.weight")
    )
    lexicon = [Term(*row) for row in sorted(terms.collect())]
    exact_terms = (
        variants.join(terms, "term")
        .filter(f"distance > edits AND {precision_filter}")
        .selectExpr("word", "0", weight_expr)
    )
    return [*(Term(*row) for row in sorted(exact_terms.distinct().collect())), *lexicon]


def _find_variants(terms: list[str], counts: DataFrame) -> DataFrame:
    """Return the words in `counts` within `max_edits` of each `term`, with their edit `distance`."""
    max_edits = np.array([max_edits_for(term) for term in terms], np.int64)
    trie = LexiconTrie(terms, max_edits.tolist())
    term_array = pa.array(terms, pa.string())

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, term_indices, distances = trie.match(batch["word"])
            matches = {
                "term": term_array.take(term_indices),
                "max_edits": max_edits[term_indices],
                "distance": distances,
            }
            yield pa.record_batch(
                matches
                | {
                    name: batch[name].take(row_indices)
                    for name in ("word", "toxic", "found")
                }
            )

    return counts.mapInArrow(
        match_terms,
        "term STRING, max_edits LONG, distance LONG, word STRING, toxic LONG, found LONG",
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the one-sided log-likelihood ratio of the observed rate, `toxic` / `found`, against `base_rate`."""
    summands = (
        f"{count_expr} * coalesce(ln({count_expr} / (found * {expected_rate}D)), 0)"
        for count_expr, expected_rate in (
            ("toxic", base_rate),
            ("(found - toxic)", 1 - base_rate),
        )
    )
    return F.expr(f"IF(toxic > found * {base_rate}D, {' + '.join(summands)}, 0)")


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards the prior, using Newton's method with clipped steps."""
    weights = np.array(_PRIOR_WEIGHTS)
    for _ in range(50):
        predictions = sigmoid(features @ weights)
        gradient = (
            features.T @ (predictions - labels)
            + (weights - _PRIOR_WEIGHTS) / _PRIOR_VARIANCE
        )
        hessian = (features.T * predictions * (1 - predictions)) @ features + np.eye(
            len(weights)
        ) / _PRIOR_VARIANCE
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.linalg.norm(step), 1)
    return tuple(weights.tolist())
