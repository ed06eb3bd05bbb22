"""Group rare spellings under a frequent word at edit distance 1, using PartEnum signatures.

A word's letters are encoded as a binary vector with one dimension for the first "e", one for the second "e", and so
on. One edit changes at most two dimensions. PartEnum (Arasu, Ganti and Kaushik 2006) partitions the dimensions into
parts and enumerates every way to omit two parts. Words one edit apart share at least one of the resulting signatures,
so an equi-join on signatures finds all such pairs, and edit distance is only computed for those candidates.

Letter counts cannot distinguish anagrams. One edit also leaves a word's prefix or suffix unchanged, so each signature
yields two join keys, one with each. Buckets that are still oversized are split losslessly by single-character
deletion hashes. Pairs are never generated from a bucket above a fixed size, and no bucket is dropped.
"""

import math
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    left,
    length,
    levenshtein,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    right,
    xxhash64,
)

from chainlake.llm import ragged
from chainlake.llm.words import ascii_lower, mix64
from chainlake.primitives.keyed import allow_skew_join
from chainlake.sources.scratch import materialize, materialize_lookup

LETTERS = r"A-Za-zÀ-ÿ"

PARTS = 5
MAX_PAIRED_WORDS = 64

# Spark's edit distance takes quadratic time, so longer words are verified by a linear comparison with more overhead.
_LONG_WORD_LENGTH = 256
# The base must be odd so that it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


def word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each run of at least `min_length` Latin letters, lowercasing only A to Z.

    Texts are never truncated, null or empty texts yield no words, and duplicate rows are not deduplicated.
    """
    matches = regexp_extract_all(
        ascii_lower(col("text")), lit(f"[{LETTERS}]{{{min_length},}}"), 0
    )
    return docs.select("doc_id", explode(matches).alias("word"))


def group_spellings(
    occurrences: DataFrame, *, min_length: int = 6, min_count: int = 5, ratio: float = 5
) -> DataFrame:
    """Group spelling variants among `word` values with at least `min_length` code points and `min_count` occurrences.

    Two words are *neighbours* if they differ by one inserted, deleted or substituted code point. A word's `form` is
    its most frequent neighbour (lexicographically smallest on ties), provided that it is at least `ratio` times as
    frequent. Its `root` is the end of its chain of forms. Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    Nulls and other columns are ignored, there is no maximum word length, and empty input gives empty output.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "a form must be more frequent than its variant, and a word needs a letter"
        )
    word_counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(word_counts.filter(col("n") >= min_count))
    neighbours = (
        find_one_edit_pairs(vocabulary, min_length)
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
        )
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr("min(struct(-near_n AS rarity, near, near_n)) AS best"),
        )
    )
    word_forms = vocabulary.join(neighbours, "word", "left").selectExpr(
        "word",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF(best.near_n >= {ratio} * n, best, NULL) AS best",
    )
    word_forms = materialize(
        word_forms.selectExpr(
            "word", "best.near AS form", "n", "n_near", "best.near_n AS form_n"
        )
    )
    with_roots = word_forms.join(_find_roots(word_forms, ratio), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as `word`, `n`, `other` and `other_n`.

    Every word in `vocabulary` must have at least `min_length` code points.
    """
    affix_len = lit(min_length // 2)
    entries = (
        vocabulary.select(
            "word", "n", explode(_hash_words(signatures)).alias("signature")
        )
        .select(
            "*",
            posexplode(array(left("word", affix_len), right("word", affix_len))).alias(
                "side", "end"
            ),
        )
        .select("word", "n", xxhash64("signature", "side", "end").alias("bucket"))
    )

    bucket_sizes = entries.groupBy("bucket").count()
    oversized = materialize_lookup(
        bucket_sizes.filter(f"count > {MAX_PAIRED_WORDS}").select("bucket")
    )
    split = entries.join(oversized, "bucket", "left_semi").withColumn(
        "rest", explode(_hash_words(deletion_hashes))
    )
    entries = entries.join(oversized, "bucket", "left_anti").unionByName(
        split.select("word", "n", xxhash64("bucket", "rest").alias("bucket"))
    )

    # Force a sort-merge join: Spark would estimate the entries at the vocabulary's size and broadcast them.
    # Both sides reuse the same shuffle.
    candidates = (
        entries.alias("a")
        .join(entries.alias("b").hint("merge"), "bucket")
        .selectExpr("a.word", "a.n", "b.word AS other", "b.n AS other_n")
        .filter("word < other AND abs(length(word) - length(other)) <= 1")
    )
    is_long = length("word") > _LONG_WORD_LENGTH
    pairs = (
        candidates.filter(is_long | (levenshtein("word", "other", 1) == 1))
        .drop("bucket")
        .distinct()
    )
    return allow_skew_join(pairs).filter(~is_long | _matches_after_first_difference())


def signatures(
    letters: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's PartEnum signatures: one hash of the remaining dimensions per pair of omitted parts."""
    distinct_letters, counts, _ = ragged.distinct_per_row(letters, bounds)
    occurrence_indices = ragged.spread(np.zeros_like(counts), counts).astype(np.uint64)
    dimensions = mix64(
        np.repeat(distinct_letters, counts) << np.uint64(32) | occurrence_indices
    )
    part_sums = np.zeros((len(bounds) - 1, PARTS), np.uint64)
    np.add.at(
        part_sums,
        (ragged.row_numbers(bounds), (dimensions % PARTS).astype(int)),
        dimensions,
    )
    subsets = combinations(range(PARTS), PARTS - 2)
    hashes = np.stack(
        [
            part_sums[:, parts].sum(axis=1) + np.uint64(i)
            for i, parts in enumerate(subsets)
        ],
        axis=1,
    )
    return hashes.ravel(), np.arange(len(bounds)) * hashes.shape[1]


def deletion_hashes(
    letters: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the distinct polynomial hashes of each word and its single-character deletions.

    Words at edit distance 1 share at least one hash.
    """
    # Append a zero sentinel. It adds nothing to the hash, so deleting it gives the hash of the whole word.
    letters = np.insert(mix64(letters + np.uint64(1)), bounds[1:], 0)
    bounds = bounds + np.arange(len(bounds))
    lengths = np.diff(bounds)
    terms = letters * np.uint64(_HASH_BASE) ** ragged.spread(
        np.zeros_like(lengths), lengths
    ).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    prefix = sums[:-1] - np.repeat(sums[bounds[:-1]], lengths)
    suffix = np.repeat(sums[bounds[1:]], lengths) - sums[1:]
    hashes, _, bounds = ragged.distinct_per_row(
        prefix + suffix * np.uint64(pow(_HASH_BASE, -1, 1 << 64)), bounds
    )
    return hashes, bounds


def _matches_after_first_difference() -> Column:
    mismatch_pos = "int(array_position(zip_with(split(word, ''), split(other, ''), (a, b) -> a <=> b), false))"
    return expr(f"""substr(word, {mismatch_pos} + int(length(word) >= length(other)))
        = substr(other, {mismatch_pos} + int(length(other) >= length(word)))""")


def _hash_words(
    kernel: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> Column:
    """Return an array column of the hashes that `kernel` computes from the code points of `word`."""

    def apply_kernel(words: pa.Array) -> pa.Array:
        word_list = words.to_pylist()
        letters = np.frombuffer("".join(word_list).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        hashes, bounds = kernel(
            letters,
            ragged.lengths_to_bounds(np.array([len(word) for word in word_list], int)),
        )
        return ragged.to_lists(hashes.view(np.int64), bounds)

    @arrow_udf("ARRAY<BIGINT>")
    def hash_letters(words: pa.Array) -> pa.Array:
        return ragged.map_slices(apply_kernel, words)

    return hash_letters(make_valid_utf8("word"))


def _find_roots(word_forms: DataFrame, ratio: float) -> DataFrame:
    """Find the `root` of each `word` that has a form, using pointer doubling.

    Counts grow by a factor of at least `ratio` at each step of a path, which bounds the number of iterations.
    """
    pointers = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    max_count_ratio = word_forms.selectExpr("max(form_n) / min(n)").first()[0] or ratio
    for _ in range(math.ceil(math.log2(math.log(max_count_ratio, ratio) + 1))):
        next_pointers = pointers.selectExpr("word AS root", "root AS next_root")
        joined = pointers.join(next_pointers, "root", "left")
        pointers = materialize(
            joined.selectExpr("word", "coalesce(next_root, root) AS root")
        )
    return pointers
