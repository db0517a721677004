"""A byte-level BPE tokenizer compiled into two deterministic transducers that count tokens without materializing them."""

import re
import sys
from array import array
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, normalizers

from riskloom.llm.arrays import KeyIndex, write_to_buffer
from riskloom.llm.words import SPACE, to_code_points

START = 0

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
# Contraction suffixes (the part after the apostrophe) in the pre-tokenization regex.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_ROOT, _NO_TOKEN = 0, -1


class SplitTransducer:
    """Finds the pre-token boundaries produced by the standard pre-tokenization regex.

    The state depends only on the last few characters, so evaluation is vectorized across all positions in a text.
    """

    def __init__(self, special_tokens: Sequence[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            "|".join(map(re.escape, longest_first)).encode() or b"(?!)"
        )
        # Derive character classes from the tokenizer library's regex engine so they match its Unicode version.
        all_chars = "".join(
            map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
        )
        self._classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        for char_class, exclude in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_WHITE, r"\S+"),
        ):
            self._classes[
                list(
                    map(
                        ord,
                        normalizers.Replace(Regex(exclude), "").normalize_str(
                            all_chars
                        ),
                    )
                )
            ] = char_class

    def segments(self, text: bytes) -> list[bytes]:
        """Split a text on special tokens. A text with n special tokens yields n + 1 segments."""
        return self._special.split(text)

    def piece_starts(self, segments: Sequence[bytes]) -> np.ndarray:
        """Return a boolean mask marking the first byte of each pre-token in the concatenated segments."""
        code_points, offsets = to_code_points(segments)
        classes = self._classes[code_points]
        is_boundary = np.zeros(len(code_points) + 4, bool)
        is_boundary[offsets] = True
        # The last whitespace character before non-whitespace is split off. A plain space prefixes the next pre-token.
        is_last_space = (
            (classes[:-1] == _WHITE)
            & (classes[1:] != _WHITE)
            & ~is_boundary[1 : len(code_points)]
        )
        starts = is_boundary.copy()
        starts[1 : len(code_points)] |= (classes[1:] != classes[:-1]) & ~(
            is_last_space & (code_points[:-1] == SPACE)
        )
        starts[: len(is_last_space)] |= is_last_space

        apostrophes = np.flatnonzero(
            (code_points == ord("'")) & starts[: len(code_points)]
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True

        byte_mask = (np.frombuffer(b"".join(segments), np.uint8) & 0xC0) != 0x80
        byte_mask[byte_mask.copy()] = starts[: len(code_points)]
        return byte_mask


class MergeTransducer:
    """Consumes a pre-token byte by byte, emitting the change in token count on each transition.

    A token sequence is the BPE encoding of its bytes if and only if no merge crosses a boundary between adjacent tokens
    (Berglund and van der Merwe, 2023). This defines an NFA whose states are the previous token and the prefix read
    of the next. Subset construction turns it into a DFA: each state is a list of NFA states, each with the difference
    between its token count and the count emitted so far. The emitted delta can be zero or negative when a byte
    allows earlier tokens to merge.

    The full automaton has far more states than any corpus visits, so transitions are compiled lazily.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        vocab = {bytes([byte]): byte for byte in range(256)}
        self._lefts = array("i", range(256))
        self._rights = array("i", range(256))
        self._merged: dict[int, int] = {}
        for left, right in merges:
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in vocab
                and right in vocab
                and self._stay_apart(vocab[left], vocab[right])
            ):
                vocab[left + right] = self._merged[vocab[left] << 32 | vocab[right]] = (
                    len(self._lefts)
                )
                self._lefts.append(vocab[left])
                self._rights.append(vocab[right])

        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token, token_id in vocab.items():
            node = _ROOT
            for byte in token:
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            self._token_at[node] = token_id
        self._inner_nodes = {edge >> 8 for edge in self._children}
        self.forget()

    @property
    def n_transitions(self) -> int:
        """The number of transitions compiled so far."""
        return len(self._transitions)

    def forget(self) -> None:
        """Clear all compiled states and transitions, invalidating every state ID except `START`."""
        self._states = [array("i", (_NO_TOKEN, _ROOT, 0)).tobytes()]
        self._state_numbers = {self._states[START]: START}
        self._transitions = KeyIndex()
        self._targets, self._emitted = np.zeros(0, np.int32), np.zeros(0, np.int16)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance a batch of states by one byte each. Return the next states and the token count deltas."""
        transition_ids, new = self._transitions.intern(
            states.astype(np.uint64) << 8 | symbols
        )
        if len(new):
            targets, emitted = zip(
                *map(self._compile, states[new].tolist(), symbols[new].tolist())
            )
            self._targets = write_to_buffer(
                self._targets, self.n_transitions - len(new), targets
            )
            self._emitted = write_to_buffer(
                self._emitted, self.n_transitions - len(new), emitted
            )
        return self._targets[transition_ids], self._emitted[transition_ids]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Compile a transition by advancing each NFA state. Exactly one of them can complete a token on this byte."""
        fields, active_states = iter(array("i", self._states[state])), []
        for previous, node, delta in zip(fields, fields, fields):
            node = self._children.get(node << 8 | byte)
            if node in self._inner_nodes:
                active_states += previous, node, delta
            if node in self._token_at and (
                previous == _NO_TOKEN
                or self._stay_apart(previous, self._token_at[node])
            ):
                last_token, emitted = self._token_at[node], delta + 1
        active_states[2::3] = [delta - emitted for delta in active_states[2::3]]
        state_key = array("i", [*active_states, last_token, _ROOT, 0]).tobytes()
        target = self._state_numbers.setdefault(state_key, len(self._states))
        if target == len(self._states):
            self._states.append(state_key)
        return target, emitted

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens, undoing their merges in reverse order.

        Token IDs follow merge rank. Ties go to the leftmost merge.
        """
        rank_limit = len(self._lefts)
        while self._merged.get(left << 32 | right, rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._rights[left]
            else:
                rank_limit, right = right + 1, self._lefts[right]
        return False
