"""Text statistics that distinguish prose from lists, spam and noise in any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa

from rosterlake.llm.words import (
    byte_table,
    count_per_text,
    hash_spans,
    to_line_buffer,
    mix64,
    split_lowercase_words,
)

_LETTER = byte_table(string.ascii_letters.encode() + bytes(range(0x80, 0x100)))
_SENTENCE_END = byte_table(b".!?")
_BYTE_CLASSES = [
    byte_table(string.ascii_uppercase.encode()),
    byte_table(string.digits.encode()),
    byte_table(b".,;:"),
    byte_table(b"!?"),
    byte_table(b"#$%&*+<=>@[\\]^_`{|}~"),
]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text: log-scaled sizes, then square roots of ratios (to spread out small values)."""
    (data, offsets), words = to_line_buffer(texts), split_lowercase_words(texts)
    n_bytes = np.diff(offsets)
    n_words = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts

    line_ends = np.flatnonzero(data == ord("\n"))
    line_starts = np.append(0, line_ends[:-1] + 1)
    line_starts, line_ends = (
        line_starts[line_ends > line_starts],
        line_ends[line_ends > line_starts],
    )
    line_offsets = np.searchsorted(line_starts, offsets)
    line_to_text = np.repeat(np.arange(len(texts)), np.diff(line_offsets))
    n_lines = np.maximum(np.diff(line_offsets), 1)

    equals_next = (words.hashes[:-1] == words.hashes[1:]) & (
        words.owners[:-1] == words.owners[1:]
    )
    word_masks = [
        lengths <= 3,
        lengths > 15,
        ~_LETTER[data[words.starts]],
        ~_LETTER[data[words.ends - 1]],
        equals_next,
    ]
    ratios = [
        count_per_text(byte_class[data], offsets) / n_bytes
        for byte_class in _BYTE_CLASSES
    ]
    ratios += [count_per_text(mask, words.bounds) / n_words for mask in word_masks]
    ratios += [
        _count_repeated_hashes(hashes, words.owners, len(texts)) / n_words
        for hashes in (words.hashes, words.shingles(3))
    ]
    ratios.append(
        _count_repeated_hashes(
            hash_spans(data, line_starts, line_ends), line_to_text, len(texts)
        )
        / n_lines
    )
    ratios.append(
        count_per_text(~_SENTENCE_END[data[line_ends - 1]], line_offsets) / n_lines
    )
    sizes = [
        words.counts,
        np.bincount(words.owners, lengths, len(texts)) / n_words,
        words.counts / n_lines,
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def _count_repeated_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> np.ndarray:
    """Count duplicate hashes within each text, excluding first occurrences."""
    hash_bits = 64 - texts.bit_length()
    keys = np.sort(
        text_indices.astype(np.uint64) << hash_bits | mix64(hashes) >> (64 - hash_bits)
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> hash_bits).astype(np.int64), minlength=texts
    )
