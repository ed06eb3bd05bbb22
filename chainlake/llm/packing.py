"""Sequence packing for tokenized documents using online sum-of-squares bin packing.

A histogram counts the open context windows (bins) at each fill level. Each document is assigned to the level that
minimizes the sum of squared counts. This keeps a variety of gap sizes available, so later documents tend to fill a
window exactly. Each task packs its own partition while tokenizing it, so no shuffle is needed.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from chainlake.llm import ragged
from chainlake.llm.token_counts import (
    TABLE_ENTRIES,
    broadcast_encoder,
    get_worker_encoder,
)
from chainlake.llm.vocabulary import TOKEN_ID_DTYPE

# To bound memory use, a task flushes its open windows when their total capacity reaches this many tokens.
MAX_OPEN_TOKENS = 1 << 23

_TOKENS_PER_BATCH = 1 << 20
_SEQUENCE_BITS = 33
_PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    max_padding: int = 32,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most `capacity` tokens.

    Each document is encoded as its token IDs followed by `end_id`. Documents longer than `capacity` fill whole
    sequences, and the remainder is packed like any other document. When a task ends, open windows with a gap larger
    than `max_padding` are filled with pieces split from the emptiest windows. Set `max_padding` to `capacity` to never
    split a document that fits.

    Returns one row per piece: `doc_id`, `start` (within the document), `length`, `doc_tokens`, `sequence_id` (unique
    but not consecutive), `offset` (within the sequence) and `ids` (little-endian unsigned 32-bit integers).

    Null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and rows with a null ID.
    Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("capacity must be positive, and max_padding not negative")
    encoder_broadcast = broadcast_encoder(
        docs, tokenizer_path, TABLE_ENTRIES, with_ids=True
    )
    max_open_windows = max(MAX_OPEN_TOKENS // capacity, 2)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        end_token = np.array([end_id], TOKEN_ID_DTYPE)
        for batch in batches:
            for row_slice in ragged.text_slices(batch["text"]):
                ids, bounds = get_worker_encoder(encoder_broadcast).encode(
                    batch["text"][row_slice]
                )
                for doc_id, token_ids in zip(
                    batch["doc_id"][row_slice].to_pylist(), np.split(ids, bounds[1:-1])
                ):
                    yield Piece(
                        doc_id,
                        len(token_ids) + 1,
                        0,
                        np.concatenate([token_ids, end_token]),
                    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        windows = SumOfSquaresPacker(capacity, max_padding, max_open_windows).pack(
            tokenize(chain([first], batches))
        )
        sequences = enumerate(windows, first["part"][0].as_py() << _SEQUENCE_BITS)
        yield from map(
            _to_record_batch, batched(sequences, _TOKENS_PER_BATCH // capacity + 1)
        )

    # Sort by hash: the algorithm works best on randomly ordered input, and task retries must see the same order.
    sorted_docs = docs.selectExpr(
        "CAST(doc_id AS BIGINT)", "text"
    ).sortWithinPartitions(xxhash64("doc_id", "text"))
    return sorted_docs.withColumn("part", spark_partition_id()).mapInArrow(
        pack, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, *, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, its pieces' `doc_ids` and `offsets`, and its `ids`.

    Token IDs are padded to `capacity` unless the token count is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens)"
    padding = f"unhex(repeat('{np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()}', {pad_length}))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"concat(aggregate(pieces.ids, X'', (head, next) -> concat(head, next)), {padding}) AS ids",
    )


class SumOfSquaresPacker:
    """Online bin packer that tracks one task's open windows by fill level."""

    def __init__(self, capacity: int, max_padding: int, max_open_windows: int):
        self._capacity = capacity
        self._max_padding = max_padding
        self._max_open_windows = max_open_windows
        self._counts = np.zeros(capacity + 1, np.int32)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack documents into windows, yielding each window when it is full or flushed."""
        for piece in documents:
            while len(piece.ids) > self._capacity:
                full_piece, piece = piece.split(self._capacity)
                yield [full_piece]
            level = self._best_level(len(piece.ids))
            window = self._take(level) if level else []
            window.append(piece)
            if (level := level + len(piece.ids)) == self._capacity:
                yield window
                continue
            # Copy the slice so a long-lived window does not keep a large document's entire token array in memory.
            window[-1] = piece._replace(ids=piece.ids.copy())
            self._counts[level] += 1
            self._windows[level].append(window)
            if self._counts.sum() >= self._max_open_windows:
                yield from self._close_all()
        yield from self._close_all()

    def _best_level(self, size: int) -> int:
        """Return the best fill level to add `size` tokens to, or 0 for a new window. Ties go to the fullest."""
        source_counts = self._counts[: self._capacity - size + 1]
        target_counts = self._counts[size:]
        cost_deltas = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts) + 2,
            np.iinfo(np.int32).max,
        )
        # Empty and full windows are excluded from the sum of squares.
        cost_deltas[0] = 2 * target_counts[0] + 1
        cost_deltas[-1] -= 1
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())

    def _take(self, level: int) -> list[Piece]:
        self._counts[level] -= 1
        return self._windows[level].pop()

    def _close_all(self) -> Iterator[list[Piece]]:
        sorted_windows = deque(
            self._take(level)
            for level in np.repeat(np.arange(self._capacity + 1), self._counts)
        )
        while sorted_windows:
            window = sorted_windows.pop()
            gap = self._capacity - sum(len(piece.ids) for piece in window)
            while sorted_windows and gap > self._max_padding:
                moved_piece, remainder = sorted_windows[0].pop().split(gap)
                window.append(moved_piece)
                gap -= len(moved_piece.ids)
                if len(remainder.ids):
                    sorted_windows[0].append(remainder)
                elif not sorted_windows[0]:
                    sorted_windows.popleft()
            yield window


def _to_record_batch(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    metadata_rows, ids = [], []
    for sequence_id, window in sequences:
        offset = 0
        for piece in window:
            metadata_rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    len(piece.ids),
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(piece.ids.tobytes())
            offset += len(piece.ids)
    columns = [
        *(pa.array(column, pa.int64()) for column in zip(*metadata_rows)),
        pa.array(ids, pa.binary()),
    ]
    return pa.record_batch(
        columns, names=[column.split()[0] for column in _PIECES_SCHEMA.split(",")]
    )
