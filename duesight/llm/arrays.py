"""Flat NumPy representations of text batches: bytes, words, hashes and spans."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(table), dtype=bool)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any of ``columns``."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_ends(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to a mask of run ends."""
    return np.roll(is_start, -1)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(values, bounds - bounds[0])

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from a column of numeric lists. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), lengths_to_bounds(lengths))

    @classmethod
    def of_arrays(cls, rows: list[np.ndarray]) -> RaggedArray:
        """Build from a non-empty list of arrays, one per row."""
        return cls(np.concatenate(rows), lengths_to_bounds([len(row) for row in rows]))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, row_count: int
    ) -> RaggedArray:
        """Group ``values`` by ``row_indices``, which must be sorted in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(row_count + 1)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self):
        bounds = self.bounds.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def followed_by(self, *others: RaggedArray) -> RaggedArray:
        parts = [self, *others]
        lengths = np.concatenate([part.lengths for part in parts])
        return RaggedArray(
            np.concatenate([part.values for part in parts]), lengths_to_bounds(lengths)
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every sliding window of ``width`` values that fits within a row."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.lengths - width + 1, 0))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Copy the given spans of ``values`` into a ragged array with one row per span."""
    return RaggedArray(
        values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
    )


def flatten_struct_lists(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a column of struct lists into each element's row index and a dict of field arrays."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    elements = column.flatten()
    fields = {
        field.name: values.to_numpy(zero_copy_only=False)
        for field, values in zip(elements.type, elements.flatten())
    }
    return np.repeat(np.arange(len(column)), lengths), fields


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open spans."""
    deltas = np.zeros(size + 1, dtype=np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def eight_byte_view(values: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``values``, zero-padded at the end."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, dtype=np.uint8)])
    return np.ndarray(values.nbytes + 1, "<u8", padded, strides=(1,))


def hash_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit content hash for each span of ``values``."""
    content = eight_byte_view(values)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = content[offsets] & LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(mix64(chunks) + remaining.view(np.uint64))

    offsets = starts * values.itemsize
    sizes = lengths * values.itemsize
    hashes = hash_chunks(offsets, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    counts = (sizes[long_spans] - 1) >> 3
    consumed = concat_ranges(1, counts) << 3
    tail_hashes = hash_chunks(
        offsets[long_spans].repeat(counts) + consumed,
        sizes[long_spans].repeat(counts) - consumed,
    )
    hashes[long_spans] += np.add.reduceat(tail_hashes, lengths_to_bounds(counts)[:-1])
    return hashes


def hash_windows(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the window of ``length`` values at each of ``starts``."""
    size = length * values.itemsize
    content = eight_byte_view(values)
    offsets = starts * values.itemsize
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(0, size, 8):
        chunks = content[offset:][offsets] & LOW_BYTE_MASKS[min(size - offset, 8)]
        hashes = mix64(hashes + chunks + GOLDEN_RATIO_64)
    return hashes


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive ``hashes``, indexed by start position."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes


def find_word_spans(
    texts: RaggedArray, word_bytes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of ``word_bytes`` within a single text."""
    in_word = in_byte_class(texts.values, word_bytes)
    continues_word = np.zeros(len(in_word) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


@dataclass(frozen=True)
class HashedWords(RaggedArray):
    """Word hashes with one row per text. Word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ) -> HashedWords:
        """Tokenize texts into runs of ``word_bytes``, lowercasing A-Z first if ``lower`` is set."""
        texts = RaggedArray.of_bytes(column)
        data = (
            np.frombuffer(texts.values.tobytes().lower(), np.uint8)
            if lower
            else texts.values
        )
        starts, ends = find_word_spans(texts, word_bytes)
        hashes = hash_spans(data, starts, ends - starts)
        return cls(hashes, np.searchsorted(starts, texts.bounds), data, starts, ends)

    def joined(self, word_indices: RaggedArray) -> pa.Array:
        """Join the words in each row of ``word_indices`` into a space-separated string."""
        needs_space = np.ones(len(word_indices.values), dtype=bool)
        needs_space[word_indices.bounds[1:][word_indices.lengths > 0] - 1] = False
        starts = self.starts[word_indices.values]
        lengths = self.ends[word_indices.values] - starts + needs_space
        words = gather(np.append(self.data, np.uint8(0)), starts, lengths)
        words.values[words.bounds[1:][needs_space] - 1] = ord(" ")
        return (
            RaggedArray(words.values, words.bounds[word_indices.bounds])
            .to_binary()
            .cast(pa.string())
        )
