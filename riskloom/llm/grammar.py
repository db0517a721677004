"""Re-Pair compression (Larsson and Moffat, 1999) of one shard of token ids, with random access."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from riskloom.llm.arrays import mix_hashes, lengths_to_offsets

# A rule stores two symbols and a length, so it must replace more than three pairs to save space.
MIN_PAIR_COUNT = 4
# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """A sequence of token ids, compressed with rules that each expand to a pair of symbols.

    Attributes:
        n_terminals: Symbols below this value are token ids. Symbol `n_terminals + r` refers to rule `r`.
        lefts: The first symbol of each rule.
        rights: The second symbol of each rule.
        lengths: The number of token ids each rule expands to.
        sequence: The top-level symbols, which expand to the original sequence.
    """

    n_terminals: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def __len__(self) -> int:
        return int(self._sequence_offsets[-1])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [`start`, `stop`), expanding only the rules that overlap that range."""
        offsets = self._sequence_offsets
        lengths = self._symbol_lengths
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - start
        ids = np.empty(stop - start, np.int32)
        while len(symbols) and len(ids):
            # Nonterminals written here are overwritten with token ids in later iterations.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.n_terminals)
            rules = symbols[nonterminal_idx] - self.n_terminals
            positions = positions[nonterminal_idx]
            lefts = self.lefts[rules]
            right_starts = positions + lengths[lefts]
            needs_left = right_starts > 0
            needs_right = right_starts < len(ids)
            symbols = np.concatenate(
                [lefts[needs_left], self.rights[rules][needs_right]]
            )
            positions = np.concatenate(
                [positions[needs_left], right_starts[needs_right]]
            )
        return ids

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])

    @cached_property
    def _sequence_offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths[self.sequence])


def compress(ids: np.ndarray) -> Grammar:
    """Repeatedly replace frequent adjacent pairs with new symbols until the gain falls below `MIN_GAIN`.

    The original algorithm replaces only the most frequent pair in each step. Here, each pass replaces every pair that
    is more frequent than those overlapping it, so a shard needs about ten vectorized passes, not thousands of steps.
    """
    sequence = ids.astype(np.uint32)
    n_terminals = int(sequence.max(initial=0)) + 1
    lengths = np.ones(n_terminals, np.int64)
    lefts = np.zeros(0, np.int64)
    rights = np.zeros(0, np.int64)
    gain = 1.0
    while len(sequence) > 1 and gain >= MIN_GAIN:
        positions, rules, pairs = _select_frequent_pairs(sequence)
        new_lefts = (pairs & 0xFFFFFFFF).view(np.int64)
        new_rights = (pairs >> 32).view(np.int64)
        gain = len(positions) / len(sequence)
        sequence[positions] = len(lengths) + rules
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        lengths = np.concatenate([lengths, lengths[new_lefts] + lengths[new_rights]])
        lefts = np.concatenate([lefts, new_lefts])
        rights = np.concatenate([rights, new_rights])
    return Grammar(
        n_terminals, lefts, rights, lengths[n_terminals:], sequence.astype(np.int64)
    )


def _select_frequent_pairs(
    sequence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select non-overlapping pairs. Return their positions, the new rule at each position, and each rule's pair.

    Pairs are counted in a hash table without collision handling. If two selected pairs collide, only one is
    replaced, and the other is deferred to the next pass, which uses a different hash function.
    """
    n_bits = max(len(sequence).bit_length() - 1, 12)
    left_multiplier, right_multiplier = (
        mix_hashes(np.array([len(sequence)], np.uint64)).view(np.uint32) | 1
    )
    slots = (
        sequence[:-1] * left_multiplier + sequence[1:] * right_multiplier >> 32 - n_bits
    ).astype(np.int64)
    counts = np.bincount(slots, minlength=1 << n_bits).astype(np.int32).take(slots)

    is_local_max = counts >= MIN_PAIR_COUNT
    is_local_max[1:] &= counts[1:] >= counts[:-1]
    is_local_max[:-1] &= counts[:-1] >= counts[1:]
    positions = _resolve_overlaps(np.flatnonzero(is_local_max), slots)

    pairs = sequence.take(positions + 1).astype(np.uint64) << 32 | sequence.take(
        positions
    )
    slots = slots.take(positions)
    pair_by_slot = np.zeros(1 << n_bits, np.uint64)
    pair_by_slot[slots] = pairs
    owns_slot = pair_by_slot.take(slots) == pairs
    frequent_slots = np.flatnonzero(
        np.bincount(slots.compress(owns_slot), minlength=1 << n_bits) >= MIN_PAIR_COUNT
    )
    rule_by_slot = np.full(1 << n_bits, -1, np.int32)
    rule_by_slot[frequent_slots] = np.arange(len(frequent_slots))
    rules = rule_by_slot.take(slots)
    selected = np.flatnonzero(owns_slot & (rules >= 0))
    return positions[selected], rules[selected], pair_by_slot[frequent_slots]


def _resolve_overlaps(positions: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Break ties between overlapping, equally frequent pairs by lowest slot, so repeats are split consistently.

    In a run of a single symbol, where the slots are also equal, keep every second pair.
    """
    ties = np.flatnonzero(np.diff(positions) == 1)
    slot_diffs = slots[positions[ties]] - slots[positions[ties] + 1]
    in_run = ties[slot_diffs == 0]
    run_starts = np.maximum.accumulate(
        np.where(np.diff(in_run, prepend=-2) > 1, in_run, 0)
    )
    run_overlaps = in_run[(in_run - run_starts) % 2 == 0] + 1
    return np.delete(
        positions,
        np.concatenate([ties[slot_diffs > 0], ties[slot_diffs < 0] + 1, run_overlaps]),
    )
