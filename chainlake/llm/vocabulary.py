"""Tokenizer loading, and pre-tokenization that splits text without changing its tokens."""

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chainlake.llm import ragged, words

TOKEN_ID_DTYPE = np.dtype("<u4")

# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_VISIBLE, _ALPHANUMERIC, _PUNCTUATION = 1, 2, 4
_PIECES_PER_CALL = 2048


@dataclass
class Vocabulary:
    """An in-memory `tokenizers` file (.json) or `sentencepiece` model (.model), so executors need no file access."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(file.read_bytes(), file.suffix == ".model")

    def __reduce__(self) -> tuple:
        return type(self), (self.content, self.is_sentencepiece)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their bounds per piece, without adding special tokens, truncating or padding."""
        texts = [piece.decode(errors="replace") for piece in pieces]
        if self.is_sentencepiece:
            id_lists = self._library.encode(texts, num_threads=1)
            return np.fromiter(
                chain.from_iterable(id_lists), TOKEN_ID_DTYPE
            ), ragged.lengths_to_bounds([len(ids) for ids in id_lists])
        encoding = self._library.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE), np.searchsorted(
            encoding.word_ids, np.arange(len(texts) + 1)
        )

    def encode_each(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Yield the token ids of each piece as raw bytes."""
        for batch in batched(pieces, _PIECES_PER_CALL):
            yield from ragged.pack(*self.encode(batch)).to_numpy(zero_copy_only=False)

    def pretoken_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that split texts into pre-tokens, each of which encodes the same alone as in context.

        Only boundaries that are unambiguous from the bytes are used, so an unusual span may hold several pre-tokens,
        which the tokenizer then splits. Texts are left unsplit for any pre-tokenizer other than byte-level BPE.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._byte_kinds is not None:
            byte_flags = self._byte_kinds.take(data)
            is_last_space = np.zeros_like(is_boundary)
            is_last_space[:-2] = words.is_space(data[:-1]) & (
                byte_flags[1:] & _VISIBLE > 0
            )
            is_last_space[offsets - 1] = False
            is_boundary |= is_last_space
            is_boundary[1:] |= is_last_space[:-1] & (data != ord(" "))
            is_boundary[1:-1] |= (byte_flags[:-1] & _ALPHANUMERIC > 0) & (
                byte_flags[1:] & _PUNCTUATION > 0
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    @cached_property
    def _library(self) -> Tokenizer | SentencePieceProcessor:
        if self.is_sentencepiece:
            return SentencePieceProcessor(model_proto=self.content)
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_kinds(self) -> np.ndarray | None:
        """Per-byte flags for boundary detection, or None if unsupported. Masked so special tokens are never split."""
        if (
            self.is_sentencepiece
            or self._library.normalizer is not None
            or self._library.pre_tokenizer is None
        ):
            return None
        config = json.loads(self._library.pre_tokenizer.__getstate__())
        if (
            config["type"] != "ByteLevel"
            or config["add_prefix_space"]
            or not config["use_regex"]
        ):
            return None
        byte_flags = np.zeros(256, np.uint8)
        byte_flags[0x21:0x7F] = byte_flags[0xC2:0xF5] = _VISIBLE
        byte_flags[list(_UNICODE_SPACE_LEAD_BYTES)] = 0
        byte_flags[
            list((string.ascii_letters + string.digits).encode())
        ] |= _ALPHANUMERIC
        byte_flags[list(string.punctuation.encode())] |= _PUNCTUATION
        for added_token in self._library.get_added_tokens_decoder().values():
            token_bytes = np.frombuffer(added_token.content.encode(), np.uint8)
            if (
                added_token.lstrip
                or added_token.rstrip
                or added_token.single_word
                or words.is_space(token_bytes).any()
            ):
                return None
            byte_flags[token_bytes[0]] = 0
            byte_flags[token_bytes] &= _VISIBLE | _ALPHANUMERIC
        return byte_flags
