"""Fuzzy matching of license text in documents using diagonal voting.

Each rolling word n-gram in a document is joined to its occurrences in the templates. A hit votes for its
*diagonal*: its document position minus its template position. A verbatim copy puts all its votes on one diagonal,
and each inserted or deleted word shifts later hits to an adjacent one. Nearby diagonals are therefore merged into
bands, and each band with enough votes gives a candidate span that is verified by word-level alignment.

One edit affects at most n of a template's n-grams, which gives a lower bound on the votes for a true match. Voting
therefore has no false negatives compared with aligning every template against every full text.

A *word* is a run of letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    posexplode,
    struct,
)

from chainlake.llm import ragged, words
from chainlake.llm.documents import nest_documents, document_key, unnest_documents
from chainlake.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from chainlake.sources.scratch import materialize_lookup, pin

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_FINDINGS_SCHEMA = """n_words BIGINT, licenses ARRAY<STRUCT<
    first_word: BIGINT, last_word: BIGINT, label: STRING, is_name: BOOLEAN, length: BIGINT, edits: BIGINT>>"""


class Match(NamedTuple):
    """A zero-based word span in a document, at edit distance `edits` from a template of `length` words."""

    first_word: int
    last_word: int
    label: str
    is_name: bool
    length: int
    edits: int


def scan_licenses(
    docs: DataFrame,
    names: Sequence[Template] = LICENSE_NAMES,
    notices: Sequence[Template] = LICENSE_NOTICES,
    *,
    width: int = 3,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of `Match` structs ordered by position in the text.

    Every occurrence of a template in `names` is reported. Related licenses share most of their text, so among
    overlapping `notices` only the closest and longest match is kept, with ties broken by position and then by label.
    `width` is the n-gram size.

    Null or empty text has no words and no matches. Text is never truncated. Duplicate rows and rows with a null ID
    each get a result, and empty input gives empty output. Existing `n_words` and `licenses` columns are overwritten.
    Only n-gram hits are shuffled, plus one shuffle of the text if the candidate spans are too large to broadcast.
    """
    patterns = [
        _Pattern.of(template, template in names, width)
        for template in (*names, *notices)
    ]
    if not patterns:
        raise ValueError("there is no template to look for")
    ngrams = _rolling_ngrams(docs, sorted({pattern.width for pattern in patterns}))
    hits = ngrams.join(_template_ngrams(docs.sparkSession, patterns), "gram")
    spans = materialize_lookup(_find_candidate_spans(hits))

    @arrow_udf(_FINDINGS_SCHEMA)
    def verify_spans(texts: pa.Array, candidate_spans: pa.Array) -> pa.Array:
        return ragged.map_slices(
            lambda *columns: _match_licenses(*columns, patterns), texts, candidate_spans
        )

    df = nest_documents(docs, document=document_key()).join(spans, "document", "left")
    df = df.select("doc", verify_spans("doc.text", "spans").alias("found"))
    return unnest_documents(
        df, n_words=col("found.n_words"), licenses=col("found.licenses")
    )


@dataclass(frozen=True)
class _Pattern:
    """A tokenized template with its n-gram size and maximum edit distance."""

    label: str
    is_name: bool
    words: list[bytes]
    width: int
    max_edits: int

    @classmethod
    def of(cls, template: Template, is_name: bool, width: int) -> "_Pattern":
        """Build a pattern, reducing the n-gram size if the allowed edits could otherwise affect every n-gram."""
        tokens = template.text.encode().translate(_NORMALIZATION_TABLE).split()
        if not tokens or not 0 < template.min_similarity <= 1 or width < 1:
            raise ValueError(
                f"{template.label} needs words, a similarity above 0 and up to 1, and a positive width"
            )
        max_edits = len(tokens) - math.ceil(
            round(template.min_similarity * len(tokens), 9)
        )
        return cls(
            template.label,
            is_name,
            tokens,
            min(width, len(tokens) // (max_edits + 1)),
            max_edits,
        )

    @property
    def min_votes(self) -> int:
        return len(self.words) - self.width + 1 - self.width * self.max_edits

    def matches_in(self, span: list[bytes], offset: int) -> Iterator[Match]:
        """Yield the best match ending at each word of the span, if it is within `max_edits`.

        Uses semi-global edit distance, so a match can start anywhere. Each DP cell encodes both the cost (high-order
        part) and the start position (low-order part), so ties go to the latest start.
        """
        edit_cost = len(span) + 1
        span_words = np.array(span, object)
        insertion_costs = edit_cost * np.arange(edit_cost)
        dp_row = np.arange(edit_cost)[::-1]
        for word in self.words:
            next_row = dp_row + edit_cost
            next_row[1:] = np.minimum(
                next_row[1:], dp_row[:-1] + edit_cost * (span_words != word)
            )
            dp_row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
        for end in np.flatnonzero(dp_row // edit_cost <= self.max_edits).tolist():
            edits, suffix_length = divmod(int(dp_row[end]), edit_cost)
            first_word = offset + len(span) - suffix_length
            last_word = offset + end - 1
            yield Match(
                first_word, last_word, self.label, self.is_name, len(self.words), edits
            )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.unpack(texts)
    return (
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return words.word_hashes(ragged.pack(*_normalize_texts(texts)).view(pa.string()))


def _template_ngrams(spark: SparkSession, patterns: Sequence[_Pattern]) -> DataFrame:
    rows = []
    for pattern_index, pattern in enumerate(patterns):
        ngrams, _ = words.ngram_hashes(
            *_word_hashes(pa.array([b" ".join(pattern.words)])), pattern.width
        )
        metadata = (
            pattern_index,
            len(pattern.words),
            pattern.max_edits,
            pattern.min_votes,
        )
        rows += [
            (ngram, position, metadata)
            for position, ngram in enumerate(ngrams.view(np.int64).tolist())
        ]
    metadata_type = pa.struct(
        dict.fromkeys(("number", "length", "max_edits", "min_votes"), pa.int32())
    )
    schema = pa.schema(
        {"gram": pa.int64(), "template_place": pa.int32(), "template": metadata_type}
    )
    return pin(
        spark.createDataFrame(pa.table(list(map(list, zip(*rows))), schema=schema))
    )


def _rolling_ngrams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per n-gram of each width, with its `document`, position (`place`) and hash (`gram`)."""

    def hash_slice(texts: pa.Array) -> pa.Array:
        hashed_words = _word_hashes(texts)
        by_width = (words.ngram_hashes(*hashed_words, width) for width in widths)
        ngram_arrays = [
            ragged.to_lists(ngrams.view(np.int64), bounds)
            for ngrams, bounds in by_width
        ]
        return pa.StructArray.from_arrays(
            ngram_arrays, [f"width_{width}" for width in widths]
        )

    @arrow_udf(", ".join(f"width_{width} ARRAY<BIGINT>" for width in widths))
    def hash_grams(texts: pa.Array) -> pa.Array:
        return ragged.map_slices(hash_slice, texts)

    doc_ngrams = docs.select(
        document_key().alias("document"), hash_grams("text").alias("grams")
    )
    by_width = doc_ngrams.select("document", explode(array("grams.*")).alias("grams"))
    return by_width.select("document", posexplode("grams").alias("place", "gram"))


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return each document's candidate `spans`: word ranges [`start`, `end`) that may contain a template."""
    diagonals = hits.groupBy(
        "document", "template", expr("place - template_place AS diagonal")
    ).agg(count("*").alias("votes"))
    # Window partition size is bounded by the document's word count, however many duplicate rows it has.
    window_spec = Window.partitionBy("document", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window_spec) > col(
        "template.max_edits"
    )
    bands = (
        diagonals.withColumn("band", count_if(is_new_band).over(window_spec))
        .groupBy("document", "template", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
        )
        .filter("votes >= template.min_votes")
    )
    span = struct(
        "template.number",
        expr("greatest(low - template.max_edits, 0) AS start"),
        expr("high + template.length + template.max_edits AS end"),
    )
    return bands.groupBy("document").agg(collect_list(span).alias("spans"))


def _match_licenses(
    texts: pa.Array, candidate_spans: pa.Array, patterns: Sequence[_Pattern]
) -> pa.Array:
    data, offsets = _normalize_texts(texts)
    word_starts, _, bounds = words.find_runs(data != ord(" "), offsets)
    matches_by_row = [[] for _ in texts]
    for row in np.flatnonzero(candidate_spans.is_valid()).tolist():
        word_offsets = np.append(
            word_starts[bounds[row] : bounds[row + 1]], offsets[row + 1]
        )
        matches = set()
        for span in candidate_spans[row].as_py():
            start_byte, end_byte = word_offsets.take(
                [span["start"], span["end"]], mode="clip"
            )
            span_words = data[start_byte:end_byte].tobytes().split()
            matches.update(
                patterns[span["number"]].matches_in(span_words, span["start"])
            )
        matches_by_row[row] = _resolve_overlapping_matches(matches, len(word_offsets))
    field_types = (
        pa.int64(),
        pa.int64(),
        pa.string(),
        pa.bool_(),
        pa.int64(),
        pa.int64(),
    )
    licenses = pa.array(
        matches_by_row, pa.list_(pa.struct(zip(Match._fields, field_types)))
    )
    return pa.StructArray.from_arrays(
        [np.diff(bounds), licenses], ["n_words", "licenses"]
    )


def _resolve_overlapping_matches(matches: set[Match], word_count: int) -> list[Match]:
    """Keep all name matches and greedily select non-overlapping notices, highest score first.

    Each matching word scores +1 and each edit scores -1.
    """
    is_covered = np.zeros(word_count, bool)
    selected = []
    for match in sorted(
        matches, key=lambda match: (2 * match.edits - match.length, match)
    ):
        span_mask = is_covered[match.first_word : match.last_word + 1]
        if match.is_name or not span_mask.any():
            span_mask |= not match.is_name
            selected.append(match)
    return sorted(selected)
