"""Splitting and hashing the words of many texts at once, inside a task.

Values of all texts lie end to end in one array, and an array of *bounds* tells where each text's values begin.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on this much text at a time, or on one text if that is longer.
PART_BYTES = 1 << 20

_NON_SPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = values.view(np.uint64) + _STEP
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def count_per_segment(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of true flags in each stretch."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` positions, whether it lies in any of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the stretches in which none of the equally long arrays changes."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position, a hash of the ``length`` values from there on; meaningless where fewer are left."""
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        hashes = mix64(hashes * _FIRST + np.roll(hashes, -step))
        reach += step
    return hashes


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into slices whose sizes add up to at most ``budget``; a larger row has a slice to itself."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, budget: int = PART_BYTES) -> Iterator[slice]:
    """Slices that hold at most ``budget`` bytes of text each, or one longer text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), budget)


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """One list for each stretch of the values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class Words:
    """The words of some texts: runs of anything but ASCII white space. A null text has none.

    ``data`` holds the texts in UTF-8, each ended by a line feed, within ``byte_bounds``. Word ``i`` is
    ``data[starts[i]:stops[i]]`` and belongs to text ``owners[i]``; each text's words lie within ``bounds``.
    """

    def __init__(self, texts: pa.Array, letters: bytes = _NON_SPACE_MASK) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        self._bytes = b"\n".join([*encoded.to_pylist(), b" " * 8])
        self.data = np.frombuffer(self._bytes, np.uint8)
        self.byte_bounds = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        edges = np.flatnonzero(np.diff(self.flags(letters), prepend=False))
        self.starts = edges[::2].copy()
        self.stops = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Lower-cased runs of letters and digits instead. Every character keeps its place in its text."""
        plain = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        return cls(plain, _ALPHANUMERIC_MASK)

    def __len__(self) -> int:
        return len(self.starts)

    def flags(self, table: bytes) -> np.ndarray:
        """For each byte of ``data``, its entry in a table of 256 zeros and ones."""
        return np.frombuffer(self._bytes.translate(table), bool)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.stops, seed)

    def hash_spans(
        self, starts: np.ndarray, stops: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """A 64-bit hash of each range of ``data``, which is read eight bytes at a time."""
        eight = np.ndarray(len(self.data) - 7, "<u8", self._bytes, strides=(1,))
        lengths = stops - starts
        salt = seed * _SECOND % (1 << 64)
        hashes = mix64((eight[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ salt)
        if len(long := np.flatnonzero(lengths > 8)):
            more = (lengths[long] - 1) // 8
            word = np.repeat(long, more)
            offset = 8 * concat_ranges(np.ones_like(more), more)
            rest = (
                eight[starts[word] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
            )
            hashes[long] += np.add.reduceat(
                mix64(mix64(rest ^ salt) + offset.view(np.uint64)),
                lengths_to_offsets(more)[:-1],
            )
        return hashes + lengths.view(np.uint64)

    def window_starts(self, length: int) -> np.ndarray:
        """The words that begin ``length`` consecutive words of one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))
