"""Fuzzy term matching by intersecting Levenshtein automata with a trie of the terms.

Each word has an automaton that accepts strings within a small edit distance. Its state is one bitmask per edit
count (Wu and Manber 1992), so transitions are vectorized across words. The trie is traversed depth-first, and a
word is pruned from a branch as soon as its automaton has no active states.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainlake.llm import ragged

MAX_EDITS = 2
# A state has 32 bits, one per prefix length (0 to 31) of a matching word.
MAX_TERM_CHARACTERS = 31 - MAX_EDITS

_MASKS_PER_BATCH = 1 << 21


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    most_edits: int = 0


class LexiconTrie:
    """A trie of terms, each matching words within its own maximum Levenshtein distance."""

    def __init__(self, terms: Sequence[str], allowed_edits: Sequence[int]):
        if (
            not all(0 < len(term) <= MAX_TERM_CHARACTERS for term in terms)
            or max(allowed_edits, default=0) > MAX_EDITS
        ):
            raise ValueError(
                f"a term has 1 to {MAX_TERM_CHARACTERS} characters and at most {MAX_EDITS} edits"
            )
        self._allowed_edits = list(allowed_edits)
        self._shortest = min(
            (len(term) - edits for term, edits in zip(terms, allowed_edits)), default=1
        )
        self._longest = max(
            (len(term) + edits for term, edits in zip(terms, allowed_edits)), default=0
        )
        # Character ids start at 1. Characters that appear in no term map to 0.
        code_points = sorted({ord(char) for term in terms for char in term})
        self._letters = np.zeros(max(code_points, default=0) + 2, np.intp)
        self._letters[code_points] = np.arange(1, len(code_points) + 1)
        self._alphabet_size = len(code_points) + 1
        self._root = _Node(most_edits=max(allowed_edits, default=0))
        for term_id, (term, edits) in enumerate(zip(terms, allowed_edits)):
            node = self._root
            for char in term:
                node = node.children.setdefault(int(self._letters[ord(char)]), _Node())
                node.most_edits = max(node.most_edits, edits)
            node.terms.append(term_id)

    def match(self, words: pa.Array) -> np.ndarray:
        """Return all matches as an array with three rows: word index, term index and edit distance."""
        lengths = pc.utf8_length(words).to_numpy()
        eligible = np.flatnonzero(
            (lengths >= self._shortest) & (lengths <= self._longest)
        )
        matches = [np.empty((3, 0), np.int64)]
        for word_ids in np.array_split(
            eligible, len(eligible) * self._alphabet_size // _MASKS_PER_BATCH + 1
        ):
            masks = self._character_masks(words.take(word_ids), lengths[word_ids])
            accepting = np.uint32(1) << lengths[word_ids].astype(np.uint32)
            states = [
                np.full(len(word_ids), (2 << edits) - 1, np.uint32)
                for edits in range(self._root.most_edits + 1)
            ]
            for indices, term_id, edits in self._descend(
                self._root, np.arange(len(word_ids)), states, masks, accepting
            ):
                matches.append(
                    np.stack([word_ids[indices], np.full(len(indices), term_id), edits])
                )
        return np.hstack(matches)

    def _character_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return a bitmask per character and word, marking the 1-based positions where the character occurs."""
        text = ragged.unpack(words)[0].tobytes().decode()
        char_ids = self._letters.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        position_bits = np.uint32(2) << ragged.spread(
            np.zeros_like(lengths), lengths
        ).astype(np.uint32)
        masks = np.zeros(self._alphabet_size * len(words), np.uint32)
        np.add.at(
            masks,
            char_ids * len(words) + np.repeat(np.arange(len(words)), lengths),
            position_bits,
        )
        return masks.reshape(self._alphabet_size, len(words))

    def _descend(
        self,
        node: _Node,
        active: np.ndarray,
        states: list[np.ndarray],
        masks: np.ndarray,
        accepting: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Traverse the subtree at `node`, yielding (word indices, term index, edit distances).

        Bit i of `states[e]` is set if the path to `node` is within e edits of the word's first i characters.
        """
        for term_id in node.terms:
            is_accepted = (
                np.array(states[: self._allowed_edits[term_id] + 1]) & accepting[active]
                > 0
            )
            yield active[is_accepted[-1]], term_id, is_accepted[
                :, is_accepted[-1]
            ].argmax(axis=0)
        for char_id, child in node.children.items():
            char_masks = masks[char_id].take(active)
            next_states = [states[0] << 1 & char_masks]
            for fewer_edits, same_edits in zip(
                states, states[1 : child.most_edits + 1]
            ):
                next_states.append(
                    same_edits << 1 & char_masks
                    | fewer_edits
                    | (fewer_edits | next_states[-1]) << 1
                )
            if next_states[-1].all():
                yield from self._descend(child, active, next_states, masks, accepting)
            elif len(viable := np.flatnonzero(next_states[-1] > 0)):
                yield from self._descend(
                    child,
                    active[viable],
                    [state[viable] for state in next_states],
                    masks,
                    accepting,
                )
