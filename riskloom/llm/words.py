"""Flat array representations of the words and characters in a batch of texts."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

from riskloom.llm.arrays import (
    Ragged,
    hash_spans,
    hash_windows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)

SPACE = ord(" ")
# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
# Code point ranges of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and ideographs.
UNSPACED_RANGES = (
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)

_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))


class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed consecutively across the batch.

    Attributes:
        data: The concatenated texts, each preceded by a space.
        starts: The start offset of each word in `data`.
        ends: The end offset of each word in `data`.
        text_starts: The start offset of each text in `data`.
        offsets: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b""])
        in_word = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(boundaries, self.text_starts) // 2

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `width` words. N-grams never cross text boundaries."""
        ngram_starts = ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))
        return ngram_starts, hash_windows(self.hashes, width)[ngram_starts]


def to_code_points(texts: Sequence[bytes]) -> Ragged:
    """Decode UTF-8 texts into a ragged array of Unicode code points."""
    decoded = [text.decode() for text in texts]
    return Ragged(
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4"),
        lengths_to_offsets(list(map(len, decoded))),
    )


def from_code_points(code_points: Ragged) -> list[bytes]:
    """Encode code points as UTF-8 texts. The inverse of `to_code_points`."""
    joined = code_points.values.astype("<u4").tobytes().decode("utf-32-le")
    offsets = code_points.offsets.tolist()
    return [joined[start:end].encode() for start, end in zip(offsets, offsets[1:])]


@cache
def major_unicode_categories() -> np.ndarray:
    """Return the first letter of every code point's Unicode category: L for letters, N for numbers and so on."""
    major_categories = "".join(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    )[::2]
    return np.frombuffer(major_categories.encode(), "S1")


@cache
def build_case_folding_table(categories: str) -> np.ndarray:
    """Build a lookup table that lowercases code points in the given major categories and maps the rest to a space."""
    code_points = np.flatnonzero(
        np.isin(
            major_unicode_categories(), [category.encode() for category in categories]
        )
    )
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    table[code_points] = np.fromiter(
        (ord(chr(code_point).lower()[0]) for code_point in code_points), np.uint32
    )
    return table


def extract_normalized_words(texts: Sequence[bytes]) -> Words:
    """Extract lowercased runs of letters, marks and numbers, so that matching ignores case and punctuation."""
    code_points = to_code_points(texts)
    return Words(
        from_code_points(
            Ragged(
                build_case_folding_table("LMN")[code_points.values], code_points.offsets
            )
        )
    )


def segment_words(texts: Sequence[bytes]) -> Words:
    """Like `extract_normalized_words`, but treat each character of an unspaced script, with its marks, as one word."""
    code_points = to_code_points(texts)
    normalized = build_case_folding_table("LMN")[code_points.values]
    unspaced = np.flatnonzero(normalized >= UNSPACED_RANGES[0][0])
    unspaced = unspaced[
        np.searchsorted(np.ravel(UNSPACED_RANGES), normalized[unspaced], "right") % 2
        == 1
    ]
    boundaries = np.union1d(unspaced, np.minimum(unspaced + 1, len(normalized) - 1))
    boundaries = boundaries[major_unicode_categories()[normalized[boundaries]] != b"M"]
    offsets = code_points.offsets + np.searchsorted(boundaries, code_points.offsets)
    return Words(
        from_code_points(Ragged(np.insert(normalized, boundaries, SPACE), offsets))
    )
