"""Vectorized tokenization and shingling of text batches, using NumPy arrays of byte offsets and 64-bit hashes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Intermediate arrays take about 40x the input size, so a task processes this many bytes (or one longer text) at a time.
BATCH_BYTES = 2 * 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE = byte_table(b" \t\n\v\f\r")
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection from integers to evenly distributed 64-bit values."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit each string."""
    binary = (
        texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    ).cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``values`` between consecutive offsets."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def chunk_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices that split ``texts`` into chunks of about ``target_bytes`` bytes."""
    chunk_ids = to_byte_buffer(texts)[1][:-1] // target_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def to_line_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_byte_buffer``, but append a newline to each text so that no word or line spans two texts."""
    data, offsets = to_byte_buffer(texts)
    return np.insert(data, offsets[1:], ord("\n")), offsets + np.arange(len(offsets))


def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end of ``data``."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span in eight-byte blocks."""
    blocks = _sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_block_counts)
    offsets = 8 * runs(1, tail_block_counts)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(tail_blocks ^ mix64(offsets)))
    return mix64(hashes)


class Words:
    """Tokenized texts from ``to_line_buffer``, where a word is a run of bytes for which ``word_mask`` is true.

    Word i spans ``starts[i]`` to ``ends[i]`` in ``data`` and belongs to text ``owners[i]``. Text t starts at byte
    offset ``byte_bounds[t]`` and word index ``bounds[t]``.
    """

    def __init__(
        self, data: np.ndarray, byte_bounds: np.ndarray, word_mask: np.ndarray
    ):
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.data, self.byte_bounds = data, byte_bounds
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.hashes = hash_spans(data, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][self.owners] - np.arange(len(self.owners))

    def beginnings(
        self, prefix_lengths: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and prefix hashes of the words longer than each prefix length (at most 8 bytes), in order."""
        first_bytes = _sliding_uint64_view(self.data)[self.starts]
        word_lengths = self.ends - self.starts
        word_ids = [np.flatnonzero(word_lengths > length) for length in prefix_lengths]
        hashes = [
            mix64(first_bytes[ids] & _LOW_BYTE_MASKS[length])
            for ids, length in zip(word_ids, prefix_lengths)
        ]
        return np.concatenate(word_ids), np.concatenate(hashes)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the shingle of ``width`` words starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        combined = np.zeros_like(self.hashes)
        for offset in range(width):
            combined = combined * 0x9E3779B97F4A7C15 + padded[
                offset : offset + len(combined)
            ] * (offset < remaining)
        return mix64(combined)


def split_lowercase_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = to_line_buffer(texts)
    return Words(_LOWER_CASE[data], offsets, ~WHITESPACE[data])
