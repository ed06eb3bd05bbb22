"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Spark extracts features from a bounded sample of labelled documents, and the model is fitted on those features.
Scoring is then a single pass over the full texts, with no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, pmod

from chainlake.llm import ragged, words
from chainlake.llm.documents import summarize_locally
from chainlake.llm.factorization import FactorizationMachine, SparseRows
from chainlake.llm.labels import training_sample

WORD_HASH_BITS = 16
METADATA_SLOTS = 4096

# Each class yields one statistic, based on the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~",
    b"\"'()-/[]",
    b" \t",
    b"\n",
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_WORD_FEATURE_OFFSET = _NUM_STATISTICS + METADATA_SLOTS
# Floor on the standard deviation, so that scaling does not amplify near-constant statistics.
_MIN_STDDEV = 0.1


class _Scaler:
    """Standardises the statistics, clipping them to the training range to avoid extrapolation."""

    def __init__(self, examples: SparseRows):
        stats = (
            examples.values[self._places(examples)]
            if len(examples.values)
            else np.zeros((1, _NUM_STATISTICS))
        )
        self._lows = stats.min(axis=0)
        self._highs = stats.max(axis=0)
        self._means = stats.mean(axis=0)
        self._deviations = np.maximum(stats.std(axis=0), _MIN_STDDEV)

    def apply(self, rows: SparseRows) -> SparseRows:
        values = rows.values.copy()
        indices = self._places(rows)
        values[indices] = (
            values[indices].clip(self._lows, self._highs) - self._means
        ) / self._deviations
        return rows._replace(values=values)

    @staticmethod
    def _places(rows: SparseRows) -> np.ndarray:
        return rows.bounds[:-1, None] + np.arange(_NUM_STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    metadata: Sequence[Column]
    scaler: _Scaler
    machine: FactorizationMachine

    def score(self) -> Column:
        """Return a column with each document's probability of label 1. Null text is scored as empty text."""
        scaler, machine = self.scaler, self.machine

        def predict(texts: pa.Array, slots: pa.Array) -> np.ndarray:
            return machine.predict(scaler.apply(_extract_features(texts, slots)))

        @arrow_udf("DOUBLE")
        def score_quality(texts: pa.Array, slots: pa.Array) -> pa.Array:
            return ragged.map_slices(predict, texts, slots)

        return score_quality("text", _metadata_slots(self.metadata))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    *,
    rank: int = 8,
    max_examples: int = 10_000,
) -> QualityModel:
    """Fit a model on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Each `metadata` expression over the document columns is a categorical feature, with null as its own category.
    Scores depend only on the text and metadata, so identical rows get identical scores. See `training_sample` for
    how duplicate and conflicting labels are handled. Unless both classes are present, every score is the smoothed
    positive rate, which is 0.5 when there are no examples.
    """

    def featurize(texts: pa.Array, slots: pa.Array) -> pa.Array:
        rows = _extract_features(texts, slots)
        columns = (
            ragged.to_lists(column, rows.bounds)
            for column in (rows.features, rows.values)
        )
        return pc.make_struct(*columns, field_names=["features", "values"])

    @arrow_udf("features ARRAY<INT>, values ARRAY<FLOAT>")
    def featurize_texts(texts: pa.Array, slots: pa.Array) -> pa.Array:
        return ragged.map_slices(featurize, texts, slots)

    def fit(sample: pa.Table) -> QualityModel:
        sample = sample.sort_by("doc_id")
        examples = SparseRows(
            ragged.from_lists(sample["features"])[0],
            *ragged.from_lists(sample["values"]),
        )
        scaler = _Scaler(examples)
        feature_count = _WORD_FEATURE_OFFSET + (1 << WORD_HASH_BITS)
        machine = FactorizationMachine.fit(
            scaler.apply(examples), sample["label"].to_numpy(), feature_count, rank
        )
        return QualityModel(metadata, scaler, machine)

    inputs = docs.select("doc_id", "text", _metadata_slots(metadata).alias("slots"))
    featurized = training_sample(inputs, labels, max_examples).withColumn(
        "row", featurize_texts("text", "slots")
    )
    return summarize_locally(featurized.select("doc_id", "label", "row.*"), fit)


def _metadata_slots(metadata: Sequence[Column]) -> Column:
    slots = (
        pmod(F.hash(lit(index), value), lit(METADATA_SLOTS))
        for index, value in enumerate(metadata)
    )
    return array(*slots).cast("array<int>")


def _extract_features(texts: pa.Array, metadata_slots: pa.Array) -> SparseRows:
    """Build one sparse row per text: statistics, then metadata, then word features with unit L2 norm."""
    hashes, bounds = words.word_hashes(texts)
    slots, counts, slot_bounds = ragged.distinct_per_row(
        (hashes >> (64 - WORD_HASH_BITS)).astype(np.int32), bounds
    )
    freqs = counts / np.repeat(np.diff(bounds), np.diff(slot_bounds))
    statistics = np.column_stack(
        [_byte_statistics(texts), _word_statistics(hashes, bounds, freqs, slot_bounds)]
    )
    metadata = _NUM_STATISTICS + ragged.from_lists(metadata_slots)[0].reshape(
        len(texts), len(metadata_slots[0])
    )

    leading_features = np.hstack(
        [np.broadcast_to(np.arange(_NUM_STATISTICS), statistics.shape), metadata]
    )
    leading_values = np.hstack([statistics, np.ones_like(metadata)])
    insert_indices = np.repeat(slot_bounds[:-1], leading_features.shape[1])
    return SparseRows(
        np.insert(
            _WORD_FEATURE_OFFSET + slots, insert_indices, leading_features.ravel()
        ),
        np.insert(
            np.sqrt(freqs, dtype=np.float32), insert_indices, leading_values.ravel()
        ),
        slot_bounds + leading_features.shape[1] * np.arange(len(slot_bounds)),
    )


def _byte_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = ragged.unpack(texts)
    histograms = np.bincount(
        256 * ragged.row_numbers(offsets) + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    counts = np.column_stack(
        [histograms[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES]
    )
    # Smooth the denominator so that very short texts do not produce extreme values.
    return np.sqrt(counts / (np.diff(offsets)[:, None] + 20))


def _word_statistics(
    hashes: np.ndarray, bounds: np.ndarray, freqs: np.ndarray, slot_bounds: np.ndarray
) -> np.ndarray:
    """Compute length, lexical diversity, word concentration and repeat rates of adjacent words, bigrams and 5-grams."""
    lengths = np.diff(bounds)
    row_ids = ragged.row_numbers(bounds)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    concentration = np.bincount(
        ragged.row_numbers(slot_bounds), freqs**2, len(lengths)
    ) - 1 / np.maximum(lengths, 1)
    repeat_counts = [
        np.bincount(row_ids[1:][is_adjacent_repeat], minlength=len(lengths))
    ]
    for width in (2, 5):
        ngrams, ngram_bounds = words.ngram_hashes(hashes, bounds, width)
        repeat_counts.append(
            np.diff(ngram_bounds)
            - np.diff(ragged.distinct_per_row(ngrams, ngram_bounds)[2])
        )
    return np.column_stack(
        [
            np.log1p(lengths),
            np.log(np.diff(slot_bounds) + 2) / np.log(lengths + 2),
            np.sqrt(np.maximum(concentration, 0)),
            *(counts / (lengths + 5) for counts in repeat_counts),
        ]
    )
