"""NumPy building blocks for the work inside a task: ragged arrays, 64-bit hashing and a hash index."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Rows of unequal length: row `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray, null_value: int) -> "Ragged":
        """Read a list column. A null list is an empty row, and a null element becomes `null_value`."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(null_value).to_numpy(),
            lengths_to_offsets(lengths),
        )

    def to_arrow(self) -> pa.ListArray:
        """Return the rows as a list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def row(self, index: int) -> np.ndarray:
        """Return one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        """Return the given rows, in the given order."""
        starts = self.offsets.take(rows)
        lengths = self.offsets.take(rows + 1) - starts
        return Ragged(
            self.values.take(ranges(starts, lengths)), lengths_to_offsets(lengths)
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return where each of several consecutive pieces starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the number of the piece to which each element belongs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each piece of `values`. An empty piece sums to 0."""
    filled = np.flatnonzero(np.diff(offsets))
    partial = np.add.reduceat(values[: offsets[-1]], offsets[filled])
    sums = np.zeros(len(offsets) - 1, partial.dtype)
    sums[filled] = partial
    return sums


def mark_run_starts(ordered: np.ndarray) -> np.ndarray:
    """Mark each element that differs from the one before it."""
    marks = np.ones(len(ordered), bool)
    marks[1:] = ordered[1:] != ordered[:-1]
    return marks


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in order. Sorting is many times faster than `np.unique` on 64-bit hashes."""
    ordered = np.sort(values)
    return ordered[mark_run_starts(ordered)]


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Mark the places below `size` that lie in a window of `width` from any of the distinct `starts`."""
    changes = np.zeros(size + width, np.int32)
    changes[starts] += 1
    changes[starts + width] -= 1
    return np.cumsum(changes[:size]) > 0


def iter_batch_slices(sizes: np.ndarray | list[int], limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that exceed a total size of `limit` by at most their last element."""
    cuts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(sizes)])


def write_to_buffer(
    buffer: np.ndarray, start: int, values: np.ndarray | list[int]
) -> np.ndarray:
    """Write `values` into `buffer` from `start`, moving to a larger buffer when they do not fit."""
    end = start + len(values)
    if end > len(buffer):
        buffer = np.concatenate(
            [buffer, np.zeros(end + end // 2 - len(buffer), buffer.dtype)]
        )
    buffer[start:end] = values
    return buffer


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """View a contiguous array as a binary column that is cut at the given byte offsets."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    for multiplier in _MIX_MULTIPLIERS:
        values = values ^ (values >> 30)
        values *= multiplier
    values ^= values >> 31
    return values


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Deal hashes into buckets by their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the given spans of `data` to 64 bits each, reading eight bytes at a time."""
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)

    def read(places: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return mix_hashes(
            (eights[places] & _LOW_BYTE_MASKS[np.minimum(n_left, 8)])
            + n_left.view(np.uint64) * HASH_MULTIPLIER
        )

    hashes = read(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    n_more = (lengths[long] - 1) // 8
    steps = 8 * ranges(1, n_more)
    tails = read(
        np.repeat(starts[long], n_more) + steps,
        np.repeat(lengths[long], n_more) - steps,
    )
    hashes[long] += np.add.reduceat(tails, lengths_to_offsets(n_more)[:-1])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of `width` consecutive hashes, by joining ever longer runs in pairs."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = mix_hashes(hashes[:-step] * HASH_MULTIPLIER + hashes[step:])
        span += step
    return hashes


class KeyIndex:
    """Numbers 64-bit keys from 0 in order of arrival: a linear-probing hash table that works on whole arrays."""

    def __init__(self, keys: np.ndarray | tuple = ()):
        self._size = 0
        self._keys = np.zeros(0, np.uint64)
        self.add(np.asarray(keys, np.uint64))

    def __len__(self) -> int:
        return self._size

    @property
    def keys(self) -> np.ndarray:
        """The keys, by number."""
        return self._keys[: self._size]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's number, or -1 for an unknown key."""
        slots = self._first_slots(keys)
        numbers = self._numbers.take(slots).astype(np.int64)
        waiting = np.flatnonzero((numbers >= 0) & (self._keys.take(numbers) != keys))
        slots = slots[waiting]
        while len(waiting):
            slots = (slots + 1) & (len(self._numbers) - 1)
            found = numbers[waiting] = self._numbers[slots]
            is_other = (found >= 0) & (self._keys[found] != keys[waiting])
            waiting = waiting[is_other]
            slots = slots[is_other]
        return numbers

    def add(self, keys: np.ndarray) -> None:
        """Give the next numbers to `keys`, which must be distinct and unknown."""
        if self._size + len(keys) >= len(self._keys):
            keys = np.concatenate([self.keys, keys])
            capacity = 1 << len(keys).bit_length()
            self._size, self._keys = 0, np.zeros(capacity, np.uint64)
            self._numbers = np.full(4 * capacity, -1, np.int32)
        numbers = self._size + np.arange(len(keys))
        slots = self._first_slots(keys)
        self._keys[numbers] = keys
        self._size += len(keys)
        while len(numbers):
            is_free = self._numbers[slots] < 0
            self._numbers[slots[is_free]] = numbers[is_free]
            lost = self._numbers[slots] != numbers
            numbers = numbers[lost]
            slots = (slots[lost] + 1) & (len(self._numbers) - 1)

    def intern(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's number, adding unknown keys, and for each new number one place of its key in `keys`."""
        numbers = self.find(keys)
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown) == 0:
            return numbers, unknown
        new, examples, which = np.unique(
            keys[unknown], return_index=True, return_inverse=True
        )
        numbers[unknown] = self._size + which
        self.add(new)
        return numbers, unknown[examples]

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * HASH_MULTIPLIER >> 65 - len(self._numbers).bit_length()).view(
            np.int64
        )
