"""Vectorized word splitting and hashing. A *word* is a run of bytes other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chainlake.llm import ragged

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def word_count(text: Column) -> Column:
    """Return the number of words in each text, or 0 for null."""

    def count_slice(texts: pa.Array) -> np.ndarray:
        data, offsets = ragged.unpack(texts)
        return np.diff(find_runs(~is_space(data), offsets)[2])

    @arrow_udf("BIGINT")
    def count_words(texts: pa.Array) -> pa.Array:
        return ragged.map_slices(count_slice, texts)

    return count_words(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Much faster than the equivalent Spark `translate`."""

    @arrow_udf("STRING")
    def lower_ascii(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return lower_ascii(text)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and per-text bounds of the runs of True in `mask`. No run spans two texts."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    lengths = np.flatnonzero(mask & ~is_continuation[1:]) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


def read_integers(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to 8 bytes at each start as a little-endian uint64. A start may be up to 8 bytes past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    strided_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return strided_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the per-text bounds."""
    data, offsets = ragged.unpack(pc.ascii_lower(texts))
    starts, lengths, bounds = find_runs(~is_space(data), offsets)
    hashes = mix64(
        lengths.astype(np.uint64) * _GOLDEN_RATIO + read_integers(data, starts, lengths)
    )
    pending = np.flatnonzero(lengths > 8)
    for bytes_read in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            ^ read_integers(
                data, starts[pending] + bytes_read, lengths[pending] - bytes_read
            )
        )
        pending = pending[lengths[pending] > bytes_read + 8]
    for index in pending.tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes, bounds


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's word n-grams. A text shorter than `ngram_size` gives one n-gram, or none if it has no words."""
    word_counts = np.diff(bounds)
    starts = bounds[:-1] + ngram_size * np.arange(len(word_counts))
    padded = np.zeros(len(hashes) + ngram_size * (len(word_counts) + 1), np.uint64)
    padded[ragged.spread(starts, word_counts)] = hashes
    rolling_hashes = padded[:-ngram_size].copy()
    for offset in range(1, ngram_size):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_RATIO + padded[offset : offset - ngram_size]
        )
    ngram_counts = np.maximum(word_counts - ngram_size + 1, np.minimum(word_counts, 1))
    return mix64(
        rolling_hashes[ragged.spread(starts, ngram_counts)]
    ), ragged.lengths_to_bounds(ngram_counts)
