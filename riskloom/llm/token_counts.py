"""Token counting with finite-state transducers, vectorized over all chunks of a batch.

Texts are split into fixed-size chunks, ignoring word boundaries. A chunk's state map gives the exit state and the
number of emitted tokens for each possible entry state. Composition of state maps is associative, so a parallel
prefix scan computes the cumulative count at every chunk in a logarithmic number of steps. As a result, one very
large text costs no more per byte than many small ones.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from riskloom.llm.arrays import lengths_to_offsets, sum_segments
from riskloom.llm.batches import annotate, share
from riskloom.llm.tokenizing import token_string_to_bytes
from riskloom.llm.transducers import START, MergeTransducer, SplitTransducer

# A worker clears its compiled transitions above this limit (about 150 MB, including their states).
MAX_TRANSITIONS = 1_000_000

_UNUSED = -1


@dataclass(frozen=True)
class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer produces for each text."""

    splitter: SplitTransducer
    merger: MergeTransducer
    chunk_bytes: int = 64

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Build a counter from the `tokenizers` JSON file of a plain byte-level BPE with the default split pattern."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        tokenizer_type = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
        )
        if any(unsupported_options) or tokenizer_type != ("BPE", "ByteLevel", True):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (token_string_to_bytes(left), token_string_to_bytes(right))
            for left, right in pairs
        ]
        return cls(
            SplitTransducer([token["content"] for token in added_tokens]),
            MergeTransducer(merges),
        )

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments = [self.splitter.segments(text) for text in texts]
        counts = self._count_segments(list(chain.from_iterable(segments)))
        return (
            sum_segments(counts + 1, lengths_to_offsets(list(map(len, segments)))) - 1
        )

    def _count_segments(self, segments: list[bytes]) -> np.ndarray:
        """Count tokens per segment, padding its last chunk and then subtracting one token per padding byte."""
        if self.merger.n_transitions > MAX_TRANSITIONS:
            self.merger.forget()
        lengths = np.array(list(map(len, segments)), np.int64)
        padding = -lengths % self.chunk_bytes
        is_text = np.repeat(
            np.tile([True, False], len(segments)),
            np.stack([lengths, padding], axis=1).ravel(),
        )
        symbols = np.zeros(len(is_text), np.uint8)
        is_continuation = np.zeros(len(is_text), bool)
        symbols[is_text] = np.frombuffer(b"".join(segments), np.uint8)
        is_continuation[is_text] = ~self.splitter.piece_starts(segments)
        maps = self._state_maps(
            symbols.reshape(-1, self.chunk_bytes),
            is_continuation.reshape(-1, self.chunk_bytes),
        )
        cumulative_counts = np.append(0, scan_counts(*maps))
        return (
            np.diff(
                cumulative_counts[
                    lengths_to_offsets((lengths + padding) // self.chunk_bytes)
                ]
            )
            - padding
        )

    def _state_maps(
        self, symbols: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Return each chunk's entry states, exit states and token counts, with one column per evaluated entry state.

        A map over all states would be very large, and it only needs to cover the previous chunk's exit states.
        Each chunk is first run from `START`, then from any exit states not yet covered. Within one long piece, these
        candidates are also forward-filled to later chunks, since periodic text would otherwise propagate them only
        one chunk per iteration.
        """
        chunk_indices = np.arange(len(symbols))
        has_no_piece_start = is_continuation.all(axis=1)
        maps = np.zeros((3, len(chunk_indices), 0), np.int64)
        candidates = np.full(len(chunk_indices), START)
        while True:
            active = np.flatnonzero(candidates != _UNUSED)
            column = np.full((3, len(chunk_indices), 1), _UNUSED)
            column[:, active, 0] = candidates[active], *self._run(
                candidates[active], symbols[active], is_continuation[active]
            )
            entries, exits, _ = maps = np.concatenate([maps, column], axis=2)

            incoming = np.roll(exits, 1, axis=0)
            incoming[:1] = START
            candidates = np.where(
                _find_state_columns(incoming, entries) == _UNUSED, incoming, _UNUSED
            ).max(axis=1)
            if np.all(candidates == _UNUSED):
                return maps
            needs_fill = (candidates == _UNUSED) & np.roll(has_no_piece_start, 1)
            candidates = candidates[
                np.maximum.accumulate(np.where(needs_fill, 0, chunk_indices))
            ]
            candidates[(entries == candidates[:, None]).any(axis=1)] = _UNUSED

    def _run(
        self, states: np.ndarray, symbols: np.ndarray, is_continuation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(states), np.int64)
        for symbol, continues_piece in zip(
            np.ascontiguousarray(symbols.T), np.ascontiguousarray(is_continuation.T)
        ):
            states, emitted = self.merger.step(
                np.where(continues_piece, states, START), symbol
            )
            counts += emitted
        return states, counts


def scan_counts(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compose state maps with a prefix scan (Hillis and Steele, 1986) and return cumulative counts at each chunk's end.

    The scan starts from the first entry state of the first chunk. Every exit state must be one of the next chunk's
    entry states.
    """
    successors = _find_state_columns(exits, np.roll(entries, -1, axis=0))
    counts = counts.copy()
    stride = 1
    while stride < len(entries):
        left_successors = successors[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], left_successors, axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], left_successors, axis=1
        )
        stride *= 2
    return counts[:, 0]


def count_tokens(docs_df: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns for each full text; both are 0 if the text is null or empty.

    No BOS or EOS token is added. A special token's string inside a text counts as a single token.
    """
    broadcast_counter = share(docs_df.sparkSession, counter)
    schema = "n_bytes long, n_tokens long"
    return annotate(
        docs_df,
        lambda texts: (list(map(len, texts)), broadcast_counter.value.count(texts)),
        schema,
    )


def _find_state_columns(states: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return each state's column index in the same row of `entries`, or `_UNUSED` if it is missing."""
    columns = np.full(states.shape, _UNUSED)
    for column in range(entries.shape[1]):
        columns[states == entries[:, column, None]] = column
    return columns
