"""Tokenization with the `tokenizers` library, cached so each distinct text fragment is encoded once per worker."""

import codecs
import os
import re
import string
from collections.abc import Sequence
from functools import cached_property
from operator import attrgetter
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from riskloom.llm.arrays import (
    KeyIndex,
    Ragged,
    hash_spans,
    lengths_to_offsets,
    write_to_buffer,
)
from riskloom.llm.words import WHITE_SPACE

# A worker clears its cache once it exceeds this many fragments or token ids (about 100 MB).
MAX_FRAGMENTS = 1_800_000
MAX_CACHED_IDS = 8_000_000

_OTHER, _WHITE, _MAYBE_WHITE, _PUNCTUATION = range(4)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Every combining mark has a UTF-8 lead byte of at least this value.
_FIRST_COMBINING_MARK_LEAD_BYTE = 0xCC
# One- and two-byte UTF-8 letters, e.g. Latin, Greek, Cyrillic, Hebrew and Arabic. No pair composes into one character.
_ONE_OR_TWO_BYTE_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x800))))
_PROBE_TEXT = "It's  a test,\n\nof 12\tcuts: déjà vu... OK? \n (in camelCase)\n"


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def build_byte_alphabet() -> str:
    """Return the byte-level alphabet: visible characters map to themselves, other bytes to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


_ALPHABET = build_byte_alphabet()
_ALPHABET_TO_BYTE = {ord(char): byte for byte, char in enumerate(_ALPHABET)}


def token_bytes_to_string(token: bytes) -> str:
    """Convert a token's bytes to a string in the byte-level alphabet."""
    return codecs.charmap_decode(token, "strict", _ALPHABET)[0]


def token_string_to_bytes(token: str) -> bytes:
    """Convert a token string back to bytes; the inverse of `token_bytes_to_string`."""
    return token.translate(_ALPHABET_TO_BYTE).encode("latin-1")


class FragmentEncoder:
    """Caching encoder that reproduces a tokenizer's ids several times faster, without adding special tokens.

    Texts are split at the tokenizer's own boundaries: before the whitespace that precedes a word, and between a
    letter and ASCII punctuation. Fragments are cached by 64-bit hash, and only cache misses go to the library.
    Supports byte-level tokenizers that keep runs of letters together and add no prefix space; others are rejected.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._forget()
        expected_ids = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode([_PROBE_TEXT.encode()]).values.tolist() != expected_ids:
            raise ValueError(
                "This tokenizer does not split texts into words and punctuation."
            )

    def __getstate__(self) -> str:
        return self._definition

    def __setstate__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Sequence[bytes]) -> Ragged:
        """Return the token ids of each text."""
        if (
            len(self._known) > MAX_FRAGMENTS
            or self._ids.offsets[len(self._known)] > MAX_CACHED_IDS
        ):
            self._forget()
        data = self._folded(b"".join(texts))
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        boundaries = self._cuts(data, text_offsets)
        n_cached = len(self._known)
        cache_indices, cache_misses = self._known.intern(
            hash_spans(data, boundaries[:-1], np.diff(boundaries))
        )
        spans = zip(
            boundaries[cache_misses].tolist(), boundaries[cache_misses + 1].tolist()
        )
        self._learn(n_cached, [data[start:end] for start, end in spans])
        ids = self._ids.take(cache_indices)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        byte_classes = np.frombuffer(data.translate(self._byte_kinds), np.uint8)
        current_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            (current_class == _WHITE)
            & (next_class != _WHITE)
            & (next_class != _MAYBE_WHITE)
        )
        raw_bytes = np.frombuffer(data, np.uint8)
        before_punct = np.flatnonzero(next_class == _PUNCTUATION)
        is_boundary[before_punct + 1] |= self._letter_endings[
            raw_bytes[before_punct - 1], raw_bytes[before_punct]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _folded(self, data: bytes) -> bytes:
        """Normalize A-Z and whitespace as the tokenizer would, to improve the cache hit rate.

        Case is preserved before combining marks and in added tokens, where it affects tokenization.
        """
        if self.tokenizer.normalizer is None:
            return data
        normalized = data.translate(self._folding)
        if any(
            token.encode().translate(self._folding) in normalized
            for token in self._added_tokens
        ):
            return data
        original = np.frombuffer(data, np.uint8)
        folded = np.frombuffer(normalized, np.uint8).copy()
        before_mark = np.flatnonzero(original[1:] >= _FIRST_COMBINING_MARK_LEAD_BYTE)
        folded[before_mark] = original[before_mark]
        return folded.tobytes()

    def _normalized(self, text: str) -> str:
        return (
            self.tokenizer.normalizer.normalize_str(text)
            if self.tokenizer.normalizer
            else text
        )

    @cached_property
    def _folding(self) -> bytes:
        """Byte translation table that lowercases A-Z and maps whitespace to spaces wherever the normalizer does."""
        candidates = {
            char: char.lower() for char in string.ascii_uppercase
        } | dict.fromkeys(string.whitespace, " ")
        mapping = {
            char: normalized
            for char, normalized in candidates.items()
            if self._normalized(char) == normalized
        }
        return bytes.maketrans(
            "".join(mapping).encode(), "".join(mapping.values()).encode()
        )

    @cached_property
    def _letter_endings(self) -> np.ndarray:
        """Lookup table of the byte pairs that end with a one- or two-byte letter.

        Excludes letters whose normalized form is not purely alphabetic, as can happen with U+0130.
        """
        ends_with_letter = np.zeros((256, 256), bool)
        for letter in _ONE_OR_TWO_BYTE_LETTERS:
            ends_with_letter[..., *letter.encode()] = self._normalized(letter).isalpha()
        return ends_with_letter

    @cached_property
    def _plain_word(self) -> re.Pattern:
        """Pattern for a space followed by already normalized letters, which needs no further pre-tokenization."""
        return re.compile(
            f" [{''.join(char for char in _ONE_OR_TWO_BYTE_LETTERS if self._normalized(char) == char)}]+"
        )

    @cached_property
    def _added_tokens(self) -> list[str]:
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        if any(token.isalpha() or token.split() != [token] for token in added_tokens):
            raise ValueError(
                "Added tokens that are plain words or hold white space are not supported."
            )
        return added_tokens

    @cached_property
    def _byte_kinds(self) -> bytes:
        no_split_chars = "".join(self._added_tokens) + "'"
        byte_classes = np.full(256, _OTHER, np.uint8)
        byte_classes[list(WHITE_SPACE)] = _WHITE
        byte_classes[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = _MAYBE_WHITE
        byte_classes[
            [ord(char) for char in string.punctuation if char not in no_split_chars]
        ] = _PUNCTUATION
        return byte_classes.tobytes()

    def _learn(self, start_index: int, fragments: list[bytes]) -> None:
        """Encode new fragments and cache their token ids, starting at fragment index `start_index`.

        Normalization and pre-tokenization dominate the library's runtime, so plain words go directly to the model.
        """
        tokenizer = self.tokenizer
        tokenize_word = self.tokenizer.model.tokenize
        get_id = attrgetter("id")
        prefix = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0].removesuffix("a")
        texts = list(map(bytes.decode, fragments))
        ids, ends = [], []
        for fragment, text, is_plain_word in zip(
            fragments, texts, map(self._plain_word.fullmatch, texts)
        ):
            if is_plain_word:
                ids += map(
                    get_id,
                    tokenize_word(
                        prefix
                        + (
                            text[1:]
                            if text.isascii()
                            else token_bytes_to_string(fragment[1:])
                        )
                    ),
                )
            else:
                ids += tokenizer.encode(text, add_special_tokens=False).ids
            ends.append(len(ids))
        n_stored = self._ids.offsets[start_index]
        values = write_to_buffer(self._ids.values, n_stored, ids)
        self._ids = Ragged(
            values,
            write_to_buffer(
                self._ids.offsets, start_index + 1, n_stored + np.array(ends, np.int64)
            ),
        )

    def _forget(self) -> None:
        self._known = KeyIndex()
        self._ids = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int32))
