import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainlake.llm import jobs
from chainlake.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import documents, generate_words
from tests.support import collect_rows


def make_pieces(sizes: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def reference_window_fills(sizes: list[int], capacity: int) -> list[int]:
    """Return sorted window fill levels by brute force, recomputing the sum of squares for every placement."""
    fills = []
    for size in sizes:
        candidates = []
        for i, fill in enumerate([*fills, 0]):
            new_fills = [*fills[:i], fill + size, *fills[i + 1 :]]
            if fill + size <= capacity:
                sum_of_squares = sum(
                    count**2
                    for level, count in Counter(new_fills).items()
                    if level < capacity
                )
                candidates.append((sum_of_squares, -fill, new_fills))
        fills = min(candidates)[2]
    return sorted(fills)


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == end_offsets[piece["sequence_id"]] and piece["length"] > 0
        )
        end_offsets[piece["sequence_id"]] += piece["length"]
    return list(end_offsets.values())


@pytest.mark.parametrize("seed", range(5))
def test_each_placement_minimizes_sum_of_squares(seed):
    sizes = random.Random(seed).choices(range(1, 13), k=120)
    windows = SumOfSquaresPacker(12, max_padding=12, max_open_windows=1000).pack(
        make_pieces(sizes)
    )
    assert sorted(
        sum(len(piece.ids) for piece in window) for window in windows
    ) == reference_window_fills(sizes, 12)


def test_open_windows_and_padding_stay_bounded_when_no_two_pieces_fit():
    consumed_pieces, closed_fills = [], []
    piece_stream = (
        consumed_pieces.append(piece) or piece for piece in make_pieces([70] * 500)
    )
    for window in SumOfSquaresPacker(100, max_padding=2, max_open_windows=50).pack(
        piece_stream
    ):
        closed_fills.append(sum(len(piece.ids) for piece in window))
        assert 70 * len(consumed_pieces) - sum(closed_fills) <= 50 * 100
    assert sum(closed_fills) == 70 * 500 and len(closed_fills) <= 360


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(50))))
        for doc_id in range(80)
    ]
    rows += [
        (80, None),
        (81, ""),
        (None, "no id"),
        (82, " ".join(generate_words(rng, 20_000))),
        (83, "twice"),
        (83, "twice"),
    ]
    pieces = pack_documents(
        documents(spark, rows), tokenizer_path, capacity=48, end_id=7, max_padding=3
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(pieces, capacity=48, pad_id=9))
    }
    actual_tokens = Counter()
    for piece in (pieces := collect_rows(pieces.coalesce(1))):
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")[
            piece["offset"] :
        ][: piece["length"]]
        actual_tokens.update(
            (piece["doc_id"], piece["doc_tokens"], *token)
            for token in enumerate(ids, piece["start"])
        )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 7]) for doc_id, text in rows
    ]
    assert actual_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert max(sequence_lengths(pieces)) == 48
    for sequence in sequences.values():
        padding = (
            0 if sequence["n_tokens"].bit_count() == 1 else 48 - sequence["n_tokens"]
        )
        assert (
            np.frombuffer(sequence["ids"], "<u4")[sequence["n_tokens"] :].tolist()
            == [9] * padding
        )


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert (
        collect_rows(
            pack_documents(documents(spark, []), tokenizer_path, capacity=8, end_id=1)
        )
        == []
    )


def test_pack_sequences_job_covers_sample_with_high_utilization(
    spark, sample, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids_by_doc = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 1], "<u4")
        for row in sample.rows("documents")
    }
    pieces = collect_rows(jobs.pack_sequences(spark, sample.path))
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
