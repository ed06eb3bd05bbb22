import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chainlake.llm import jobs, token_counts
from chainlake.llm.token_counts import TwoTierEncoder, with_token_counts
from chainlake.llm.vocabulary import Vocabulary
from tests.llm.support import documents, generate_words
from tests.support import assert_rows_equal, get_query_plan, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0  　'<|>.,!é9ß語😀",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "'T",
        "the",
        " the",
        "x" * 15,
        "x" * 16,
        "<|endoftext|>",
        "<|end",
        "oftext|>",
    ],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a\n\n",
    "b",
    "it's  <|endoftext|>\n\n<|endoftext|>'ll",
    "語" * 3000,
    "y" * 20_000,
]


def make_encoder(
    vocabulary: Vocabulary, frequent_pieces: list[bytes], with_ids: bool
) -> TwoTierEncoder:
    return TwoTierEncoder(
        vocabulary,
        pa.array(frequent_pieces),
        pa.array(vocabulary.encode_each(frequent_pieces)),
        with_ids,
    )


@pytest.fixture(scope="module")
def library(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> TwoTierEncoder:
    frequent_pieces = [
        b" the",
        b"the",
        b",",
        b"\n",
        b"\x00",
        b"'s",
        b"x" * 15,
        " é".encode(),
    ]
    return make_encoder(Vocabulary.load(tokenizer_path), frequent_pieces, with_ids=True)


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=14
        ).map("".join),
        max_size=6,
    )
)
def test_two_tier_encoder_matches_reference_tokenizer(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


def test_tokenizer_is_called_only_when_both_tiers_miss(tokenizer_path, monkeypatch):
    vocabulary = Vocabulary.load(tokenizer_path)
    cache_misses = []
    encoder = make_encoder(vocabulary, [b" the", b","], with_ids=False)
    original_encode = vocabulary.encode
    monkeypatch.setattr(
        vocabulary,
        "encode",
        lambda pieces: cache_misses.extend(pieces) or original_encode(pieces),
    )
    encoder.count(pa.array([" the okapi, the okapi"]))
    encoder.count(pa.array([" okapi the zebu"]))
    assert cache_misses == [b" okapi", b" zebu"]


def test_counts_are_correct_when_cache_is_full(encoder, library, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", 10)
    for seed in range(3):
        text = " ".join(generate_words(random.Random(seed), 200))
        assert np.array_equal(
            encoder.count(pa.array([text])), [len(library.encode(text).ids)]
        )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = (
        Tokenizer.from_file(path)
        if name.endswith(".json")
        else SentencePieceProcessor(model_file=path)
    )
    long_text = " ".join(generate_words(random.Random(0), 30_000))
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (4, "b"), (4, "b")]
    )
    counts_df = with_token_counts(
        docs.withColumnRenamed("size", "n_tokens"), path, table_entries=64
    )
    assert counts_df.columns == docs.withColumnRenamed("size", "n_tokens").columns
    assert_rows_equal(
        counts_df,
        [
            row | {"n_tokens": len(tokenizer.encode(row["text"] or ""))}
            for row in collect_rows(docs)
        ],
    )


def test_empty_input_returns_no_counts(spark, tokenizer_path):
    assert collect_rows(with_token_counts(documents(spark, []), tokenizer_path)) == []


def test_count_tokens_job_matches_reference_without_shuffle(spark, sample, library):
    counts_df = jobs.count_tokens(spark, sample.path)
    assert "Exchange" not in get_query_plan(counts_df)
    expected = [
        (row, len(library.encode(row["text"]))) for row in sample.rows("documents")
    ]
    assert_rows_equal(
        counts_df,
        [
            row
            | {
                "n_bytes": len(row["text"].encode()),
                "n_tokens": n,
                "over_limit": n > 512,
            }
            for row, n in expected
        ],
    )
