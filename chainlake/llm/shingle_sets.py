"""Build the shingle sets of a corpus, each sorted rarest first by document frequency across distinct texts.

A corpus has about as many shingles as words, too many to shuffle as rows, so texts are hash-partitioned into chunks.
Each chunk pre-aggregates its shingle counts and sends each counting bucket one message with a four-byte key per
distinct shingle, then receives one byte per key. A shingle that occurs in every text thus costs one entry per chunk.

Counters are keyed by the top bits of the shingle hash, so a few shingles collide. Collisions can only overestimate a
frequency, and do so equally for all texts, so the ordering is consistent and a count of 1 guarantees uniqueness.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from chainlake.llm import ragged, words
from chainlake.primitives.keyed import cogroup

CHUNK_BYTES = 2 << 20
TEXT_BYTES_PER_BUCKET = 8 << 20

# Number of times the suffix filter bisects the hash range.
SUFFIX_DEPTH = 4
SUFFIX_CELLS = 1 << SUFFIX_DEPTH
# Number of 64-bit words in a set's parity sketch, which has one bit per cell.
PARITY_WORDS = 16

_SETS_SCHEMA = """text_key BINARY, node BIGINT, size BIGINT, shared ARRAY<BIGINT>,
    sketch STRUCT<size: BIGINT, parities: ARRAY<BIGINT>>,
    prefix ARRAY<STRUCT<shingle: BIGINT, position: INT, suffix: ARRAY<INT>>>"""


def text_key() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def ordered_shingle_sets(
    docs: DataFrame, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return one shingle set per distinct text in `docs`. `text_bytes` is the total size of the texts.

    Each row has the `text_key`, a numeric `node` id and the set `size`. Of the set's first
    size - ceil(threshold * size) + 1 shingles, `prefix` lists those that may occur in another text, each with its
    `position` and a `suffix` histogram of the later shingles per hash range cell. If `prefix` is non-empty, `shared`
    holds all shingles that may occur in another text, and `sketch` holds their total count and the parity of their
    count in each of many finer cells.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    chunk_count = max(text_bytes // CHUNK_BYTES + 1, parallelism)
    kernels = _ShingleKernels(
        width,
        threshold,
        max(text_bytes // TEXT_BYTES_PER_BUCKET, parallelism).bit_length(),
    )
    chunks = (
        docs.selectExpr("coalesce(text, '') AS text")
        .groupBy(pmod(xxhash64("text"), lit(chunk_count)).alias("chunk"))
        .agg(collect_set("text").alias("texts"))
        .selectExpr("chunk", "explode_outer(texts) AS text")
    )
    counts = chunks.groupBy("chunk").applyInArrow(
        lambda texts: kernels.tally(texts),
        "bucket BIGINT, chunk BIGINT, counters BINARY, counts BINARY",
    )
    freqs = counts.groupBy("bucket").applyInArrow(
        kernels.answer, "bucket BIGINT, chunk BIGINT, grades BINARY"
    )
    return cogroup(chunks, freqs, ["chunk"]).applyInArrow(
        lambda texts, grades: kernels.order(texts, grades), _SETS_SCHEMA
    )


@dataclass(frozen=True)
class _ShingleKernels:
    width: int
    threshold: Fraction
    bucket_bits: int

    def tally(self, chunk: pa.Table) -> pa.Table:
        """Count a chunk's shingles and return the partial counts as one message per bucket."""
        counter_keys, counts = np.unique(
            self._counters(self._shingles(chunk["text"])[0]), return_counts=True
        )
        buckets, starts = np.unique(counter_keys >> 32, return_index=True)
        bounds = np.append(starts, len(counter_keys))
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "chunk": pa.repeat(chunk["chunk"][0], len(buckets)),
                "counters": ragged.pack(counter_keys.astype(np.uint32), bounds),
                "counts": ragged.pack(counts.astype(np.uint32), bounds),
            }
        )

    @staticmethod
    def answer(messages: pa.Table) -> pa.Table:
        """Sum the partial counts and return each entry's grade, ceil(2 * log2(frequency)). Grade 0 means unique."""
        counter_keys, bounds = ragged.unpack(messages["counters"], np.uint32)
        key_indices = np.unique(counter_keys, return_inverse=True)[1]
        totals = np.bincount(
            key_indices, ragged.unpack(messages["counts"], np.uint32)[0]
        )
        grades = np.ceil(2 * np.log2(totals)).astype(np.uint8)
        return messages.select(["bucket", "chunk"]).append_column(
            "grades", ragged.pack(grades[key_indices], bounds)
        )

    def order(self, chunk: pa.Table, freqs: pa.Table) -> pa.Table:
        """Sort each shingle set in a chunk by (grade, hash), and build its prefix and sketch."""
        texts = chunk["text"].sort()
        shingles, bounds = self._shingles(texts)
        key_indices = np.unique(self._counters(shingles), return_inverse=True)[1]
        grades = ragged.unpack(freqs.sort_by("bucket")["grades"])[0][key_indices]

        sizes = np.diff(bounds)
        unique_counts = ragged.row_sums(grades == 0, bounds)
        min_overlaps = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        prefix_counts = np.maximum(
            np.minimum(sizes - min_overlaps + 1, sizes) - unique_counts, 0
        )
        row_ids = ragged.row_numbers(bounds)
        shared_indices = np.flatnonzero((grades > 0) & (prefix_counts > 0)[row_ids])
        shared = shingles[
            shared_indices[
                np.lexsort((grades[shared_indices], row_ids[shared_indices]))
            ]
        ]
        shared_bounds = np.searchsorted(shared_indices, bounds)

        prefix_indices = ragged.spread(shared_bounds[:-1], prefix_counts)
        positions = ragged.spread(unique_counts, prefix_counts).astype(np.int32)
        suffixes = _cell_counts(
            shared, prefix_indices + 1, np.repeat(shared_bounds[1:], prefix_counts)
        )
        prefix = pc.make_struct(
            shared[prefix_indices].view(np.int64),
            positions,
            suffixes,
            field_names=["shingle", "position", "suffix"],
        )
        return pa.table(
            {
                "text_key": [
                    hashlib.sha256(text).digest()
                    for text in texts.cast(pa.large_binary()).to_pylist()
                ],
                "node": (chunk["chunk"][0].as_py() << 32) + np.arange(len(texts)),
                "size": sizes,
                "shared": ragged.to_lists(shared.view(np.int64), shared_bounds),
                "sketch": _build_sketches(shared, shared_bounds),
                "prefix": ragged.to_lists(
                    prefix, ragged.lengths_to_bounds(prefix_counts)
                ),
            }
        )

    def _shingles(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, bounds = ragged.distinct_per_row(
            *words.ngram_hashes(*words.word_hashes(texts), self.width)
        )
        return shingles, bounds

    def _counters(self, shingles: np.ndarray) -> np.ndarray:
        return shingles >> (32 - self.bucket_bits)


def _build_sketches(shingles: np.ndarray, bounds: np.ndarray) -> pa.StructArray:
    parities = np.zeros((len(bounds) - 1, PARITY_WORDS), np.uint64)
    word_indices = ragged.row_numbers(bounds), (shingles // 64 % PARITY_WORDS).astype(
        int
    )
    np.bitwise_xor.at(parities, word_indices, np.uint64(1) << shingles % 64)
    parity_lists = ragged.to_lists(
        parities.ravel().view(np.int64), PARITY_WORDS * np.arange(len(bounds))
    )
    return pc.make_struct(
        np.diff(bounds), parity_lists, field_names=["size", "parities"]
    )


def _cell_counts(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Count the shingles per hash range cell for each slice `shingles[start:end]`."""
    cells = shingles >> (64 - SUFFIX_DEPTH)
    cumulative_counts = (
        ragged.lengths_to_bounds(cells == cell) for cell in range(SUFFIX_CELLS)
    )
    counts = np.stack(
        [
            (cumsum[ends] - cumsum[starts]).astype(np.int32)
            for cumsum in cumulative_counts
        ],
        axis=1,
    )
    return ragged.to_lists(counts.ravel(), SUFFIX_CELLS * np.arange(len(starts) + 1))
