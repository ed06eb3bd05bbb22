"""Score lexicon hits by their surrounding context to distinguish direct abuse from quoted abuse."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainlake.llm import ragged, words
from chainlake.llm.fuzzy_lexicon import LexiconTrie

# Markers of reported speech and of second-person address in English, German, French and Spanish.
REPORTING_WORDS = """said says wrote writes called calls quoted quote word words term phrase slur insult
    sagte schrieb nannte wort begriff zitat disait écrit traité mot terme citation
    dijo escribió llamó palabra término cita""".split()
SECOND_PERSON_WORDS = "you you're your yourself bist dich dir dein deine toi vous êtes tú eres usted".split()

# These can replace a letter inside a word, as in "id!ot". Any other ASCII punctuation is a word boundary.
_INTRAWORD_SYMBOLS = "!#$%&'*@"
_IS_WORD_BYTE = np.array(
    [
        byte >= 0x80 or chr(byte).isalnum() or chr(byte) in _INTRAWORD_SYMBOLS
        for byte in range(256)
    ]
)
_UNICODE_QUOTES = "[“”„‟«»‹›「」]"
_UNICODE_SEPARATORS = r"[\x{80}-\x{A9}\x{BF}\x{2000}-\x{200A}\x{2010}-\x{2018}\x{201A}-\x{205F}\x{3000}-\x{3002}]"


class Term(NamedTuple):
    """A lexicon entry: a lowercase word, its maximum edit distance, and a weight from 0 to 1."""

    word: str
    max_edits: int
    weight: float = 1.0


@dataclass(frozen=True)
class ContextRules:
    """Multipliers applied to a hit's weight for each edit and for context cues within `window` words."""

    window: int = 12
    per_edit: float = 0.8
    quoted: float = 0.2
    reported: float = 0.5
    addressed: float = 1.5
    reporting_words: Sequence[str] = tuple(REPORTING_WORDS)
    addressing_words: Sequence[str] = tuple(SECOND_PERSON_WORDS)


class TokenizedTexts:
    """Texts encoded as indices into a `dictionary` of lowercase words. `bounds` holds each text's word offsets."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.replace_substring_regex(texts, _UNICODE_QUOTES, '"'),
            _UNICODE_SEPARATORS,
            " ",
        )
        self._data, self._offsets = ragged.unpack(normalized)
        is_in_word = _IS_WORD_BYTE.take(self._data)
        self._starts, lengths, self.bounds = words.find_runs(is_in_word, self._offsets)
        raw_tokens = ragged.pack(
            self._data[is_in_word], ragged.lengths_to_bounds(lengths)
        ).dictionary_encode()
        lowercased = pc.utf8_lower(raw_tokens.dictionary.cast(pa.string()))
        cleaned = pc.ascii_trim(
            pc.replace_substring(lowercased, "’", "'"), _INTRAWORD_SYMBOLS
        ).dictionary_encode()
        self.dictionary = cleaned.dictionary
        self.words = cleaned.indices.take(raw_tokens.indices).to_numpy()

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def places_of(self, target_words: Sequence[str]) -> np.ndarray:
        is_target = pc.is_in(
            self.dictionary, pa.array(target_words, pa.string())
        ).to_numpy(zero_copy_only=False)
        return np.flatnonzero(is_target.take(self.words))

    def quotations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word positions of quoted spans. Quotes are paired within each line."""
        quotes = np.flatnonzero(self._data == ord('"'))
        line_starts = np.union1d(self._offsets, np.flatnonzero(self._data == ord("\n")))
        lines = np.searchsorted(line_starts, quotes, side="right")
        is_opening = (np.arange(len(quotes)) - np.searchsorted(lines, lines)) % 2 == 0
        opening = np.flatnonzero(is_opening[:-1] & (lines[:-1] == lines[1:]))
        return np.searchsorted(self._starts, quotes[opening]), np.searchsorted(
            self._starts, quotes[opening + 1]
        )


class AbuseScanner:
    """Aggregates the evidence of abuse in each text into a struct with the `EVIDENCE` schema."""

    EVIDENCE = "n_words LONG, n_hits LONG, n_quoted LONG, total DOUBLE, peak DOUBLE, terms ARRAY<STRING>"

    def __init__(self, lexicon: Sequence[Term], rules: ContextRules):
        self._rules = rules
        self._terms = [term.word for term in lexicon]
        self._weights = np.array([term.weight for term in lexicon], float)
        self._trie = LexiconTrie(self._terms, [term.max_edits for term in lexicon])

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Score each text. `total` is the sum of its hit scores; `peak` is the highest sum in any hit's window."""
        tokens = TokenizedTexts(texts)
        positions, term_ids, weights = self._hits(tokens)
        text_indices = tokens.owners(positions)
        window_starts = np.maximum(
            positions - self._rules.window, tokens.bounds[text_indices]
        )
        window_ends = np.minimum(
            positions + self._rules.window + 1, tokens.bounds[text_indices + 1]
        )

        def any_in_window(cue_positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return np.searchsorted(cue_positions, ends) > np.searchsorted(
                cue_positions, window_starts
            )

        quote_starts, quote_ends = tokens.quotations()
        is_quoted = np.searchsorted(
            quote_starts, positions, side="right"
        ) > np.searchsorted(quote_ends, positions, side="right")
        is_quoted &= any_in_window(quote_starts, positions + 1) | any_in_window(
            quote_ends - 1, window_ends
        )
        is_addressed = (
            any_in_window(tokens.places_of(self._rules.addressing_words), window_ends)
            & ~is_quoted
        )
        is_reported = (
            any_in_window(tokens.places_of(self._rules.reporting_words), positions)
            & ~is_addressed
        )
        scores = (
            weights * self._rules.quoted**is_quoted * self._rules.reported**is_reported
        )
        scores *= self._rules.addressed**is_addressed

        # Sum as fixed-point integers so that a text's scores do not depend on earlier texts in the batch.
        prefix_sums = ragged.lengths_to_bounds(np.rint(scores * 1e6).astype(np.int64))
        peaks = np.zeros(len(texts), np.int64)
        np.maximum.at(
            peaks,
            text_indices,
            prefix_sums[np.searchsorted(positions, window_ends)]
            - prefix_sums[np.searchsorted(positions, window_starts)],
        )
        hit_bounds = np.searchsorted(positions, tokens.bounds)
        distinct_term_ids, _, term_bounds = ragged.distinct_per_row(
            term_ids, hit_bounds
        )
        return pc.make_struct(
            np.diff(tokens.bounds),
            np.diff(hit_bounds),
            ragged.row_sums(is_quoted, hit_bounds),
            np.diff(prefix_sums[hit_bounds]) / 1e6,
            peaks / 1e6,
            ragged.to_lists(
                pa.array(self._terms, pa.string()).take(distinct_term_ids), term_bounds
            ),
            field_names=[column.split()[0] for column in self.EVIDENCE.split(",")],
        )

    def _hits(
        self, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matching word's position, highest-weighted term, and weight after the edit penalty."""
        word_ids, term_ids, edits = self._trie.match(tokens.dictionary)
        weights = self._weights[term_ids] * self._rules.per_edit**edits
        order = np.lexsort((term_ids, -weights))
        distinct_word_ids, first_indices = np.unique(word_ids[order], return_index=True)
        best_matches = np.full(len(tokens.dictionary), -1)
        best_matches[distinct_word_ids] = order[first_indices]
        match_indices = best_matches.take(tokens.words)
        positions = np.flatnonzero(match_indices >= 0)
        return (
            positions,
            term_ids[match_indices[positions]],
            weights[match_indices[positions]],
        )
