"""Exact token counts using a two-tier map-side lookup.

A small set of frequent pre-tokens makes up most of a corpus. Tier one is a broadcast hash table of their token counts,
probed for a whole slice of text at once. Misses fall back to tier two, a cache that each Python worker keeps across
tasks. Only pre-tokens that miss both tiers reach the tokenizer library. Pre-tokens are never shuffled.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chainlake.llm import ragged, words
from chainlake.llm.documents import summarize_locally
from chainlake.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary

# Tier one uses 25 bytes per entry. Frequencies are estimated from a sample, which affects speed but never results.
TABLE_ENTRIES = 1 << 17
SAMPLE_DOCUMENTS = 8192
_SAMPLE_TASKS = 4
_MAX_KEY_BYTES = 15

CACHE_ENTRIES = 1 << 18
_MAX_CACHED_BYTES = 48


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, table_entries: int = TABLE_ENTRIES
) -> DataFrame:
    """Add `n_tokens`, matching the tokenizer library's count for the full text without added special tokens.

    Null or empty texts have zero tokens. Rows are counted independently, regardless of id, and empty input gives
    empty output. An existing `n_tokens` column is overwritten; all other columns are preserved.
    """
    shared = broadcast_encoder(docs, tokenizer_path, table_entries, with_ids=False)

    @arrow_udf("BIGINT")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return ragged.map_slices(get_worker_encoder(shared).count, texts)

    return docs.withColumn("n_tokens", count_tokens("text"))


class PretokenTable:
    """An open-addressing hash table keyed on raw bytes, so there are no false positives. Entry 0 means a miss."""

    def __init__(self, pretokens: pa.Array):
        data, bounds = ragged.unpack(pretokens)
        self._heads, self._tails = self._keys(data, np.insert(bounds, 0, 0))
        self._slots = np.zeros(2 << max(len(pretokens) - 1, 0).bit_length(), np.int32)
        entries = np.arange(len(pretokens), 0, -1)
        slots = self._home(self._heads[entries], self._tails[entries])
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            has_collision = self._slots[slots] != entries
            entries = entries[has_collision]
            slots = (slots[has_collision] + 1) % len(self._slots)

    def find(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each pre-token's 1-based index in the array the table was built from, or 0 for a miss."""
        heads, tails = self._keys(data, bounds)
        slots = self._home(heads, tails)
        entries = self._slots.take(slots)
        pending = np.flatnonzero(self._is_other(entries, heads, tails))
        while len(pending):
            slots[pending] += 1
            entries[pending] = self._slots.take(slots[pending], mode="wrap")
            pending = pending[
                self._is_other(entries[pending], heads[pending], tails[pending])
            ]
        return entries

    @staticmethod
    def _keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = bounds[:-1]
        sizes = np.minimum(np.diff(bounds), _MAX_KEY_BYTES + 1)
        tails = words.read_integers(data, starts + 8, sizes - 8) << 8 | sizes.astype(
            np.uint64
        )
        return words.read_integers(data, starts, sizes), tails

    def _home(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return words.mix64(heads + 31 * tails).view(np.int64) & (len(self._slots) - 1)

    def _is_other(
        self, entries: np.ndarray, heads: np.ndarray, tails: np.ndarray
    ) -> np.ndarray:
        return (entries > 0) & (
            (self._heads.take(entries) != heads) | (self._tails.take(entries) != tails)
        )


class TwoTierEncoder:
    """Counts tokens using a table of `frequent` pre-tokens and a fallback cache. Encoding requires `with_ids`."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        frequent: pa.Array,
        frequent_ids: pa.Array,
        with_ids: bool,
    ):
        self._vocabulary = vocabulary
        self._table = PretokenTable(frequent)
        self._cache: dict[bytes, bytes] = {}
        ids, bounds = ragged.unpack(frequent_ids, TOKEN_ID_DTYPE)
        bounds = np.insert(bounds, 0, 0)
        self._lengths = np.diff(bounds).astype(np.uint8)
        self._ids, self._starts = (
            (ids, bounds[:-1].astype(np.int32)) if with_ids else (None, None)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        _, lengths, _, bounds = self._look_up(texts)
        return ragged.row_sums(lengths, bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and the bounds of each text."""
        entries, lengths, missed_ids, bounds = self._look_up(texts)
        starts = self._starts.take(entries)
        starts[entries == 0] = (
            len(self._ids) + ragged.lengths_to_bounds(lengths[entries == 0])[:-1]
        )
        ids = np.concatenate([self._ids, missed_ids]).take(
            ragged.spread(starts, lengths)
        )
        return ids, ragged.lengths_to_bounds(lengths)[bounds]

    def _look_up(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each pre-token's table entry and token count, the token ids of misses, and the bounds of each text."""
        data, offsets = ragged.unpack(texts)
        pretoken_bounds = self._vocabulary.pretoken_bounds(data, offsets)
        entries = self._table.find(data, pretoken_bounds)
        lengths = self._lengths.take(entries).astype(np.int64)
        miss_indices = np.flatnonzero(entries == 0)
        missed = (
            ragged.pack(data, pretoken_bounds).take(miss_indices).dictionary_encode()
        )
        encoded = pa.array(
            self._ask_cache(missed.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        missed_ids, missed_bounds = ragged.unpack(
            encoded.take(missed.indices), TOKEN_ID_DTYPE
        )
        lengths[miss_indices] = np.diff(missed_bounds)
        return entries, lengths, missed_ids, np.searchsorted(pretoken_bounds, offsets)

    def _ask_cache(self, pretokens: np.ndarray) -> list[bytes]:
        encoded = list(map(self._cache.get, pretokens))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        if len(self._cache) + len(miss_indices) > CACHE_ENTRIES:
            self._cache.clear()
        for index, ids in zip(
            miss_indices, self._vocabulary.encode_each(pretokens[miss_indices].tolist())
        ):
            encoded[index] = ids
            if len(pretokens[index]) <= _MAX_CACHED_BYTES:
                self._cache[pretokens[index]] = ids
        return encoded


def broadcast_encoder(
    docs: DataFrame, tokenizer_path: str, table_entries: int, with_ids: bool
) -> Broadcast:
    """Build and broadcast an encoder whose tier one holds at most `table_entries` frequent pre-tokens from `docs`."""
    vocabulary = Vocabulary.load(tokenizer_path)

    def get_most_frequent(counts: pa.Table) -> pa.Table:
        grouped = counts.group_by(
            counts.drop_columns("counts").column_names, use_threads=False
        )
        totals = grouped.aggregate([("counts", "sum")])
        return totals.rename_columns({"counts_sum": "counts"}).sort_by(
            [("counts", "descending")]
        )[:table_entries]

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.schema({"values": pa.binary(), "counts": pa.int64()}).empty_table()
        for batch in batches:
            for rows in ragged.text_slices(batch["text"]):
                data, offsets = ragged.unpack(batch["text"][rows])
                bounds = vocabulary.pretoken_bounds(data, offsets)
                counts = pc.value_counts(
                    ragged.pack(data, bounds).filter(np.diff(bounds) <= _MAX_KEY_BYTES)
                )
                totals = get_most_frequent(
                    pa.concat_tables([totals, pa.Table.from_struct_array(counts)])
                )
        ids = pa.array(
            vocabulary.encode_each(totals["values"].to_pylist()), pa.binary()
        )
        yield from totals.append_column("ids", ids).to_batches()

    sample = docs.select("text").sample(
        SAMPLE_DOCUMENTS / max(docs.count(), SAMPLE_DOCUMENTS), seed=0
    )
    partials = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        count_pretokens, "values BINARY, counts BIGINT, ids BINARY"
    )

    def build_pickled_encoder(counts: pa.Table) -> bytes:
        frequent = get_most_frequent(counts)
        return cloudpickle.dumps(
            TwoTierEncoder(vocabulary, frequent["values"], frequent["ids"], with_ids)
        )

    return docs.sparkSession.sparkContext.broadcast(
        summarize_locally(partials, build_pickled_encoder)
    )


def get_worker_encoder(shared: Broadcast) -> TwoTierEncoder:
    """Return the worker-local encoder, deserialising it on first use.

    Workers reuse the broadcast handle across tasks, so storing the encoder on it preserves the cache.
    """
    if not hasattr(shared, "encoder"):
        shared.encoder = pickle.loads(shared.value)
    return shared.encoder
