"""Tokenization in byte-limited batches that produces exactly the same ids as encoding each text whole."""

import json
import os
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rosterlake.llm.words import (
    WHITESPACE,
    lengths_to_offsets,
    byte_table,
    to_binary_array,
    to_byte_buffer,
    runs,
)

BATCH_BYTES = 4 * 2**20

# An encoder evicts the newest half of its segment cache when the cache exceeds this size.
MEMORY_BYTES = 128 * 2**20

_OVERHEAD_PER_PIECE = 140
_PIECES_PER_CALL = 256

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_PENULTIMATE_BYTE = byte_table(b"\xc2\x9a\xa0\x80\x81")
_LETTER_OR_DIGIT = byte_table((string.ascii_letters + string.digits).encode())
_PUNCTUATION = byte_table(b'.,;:!?")#$%&*')


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer (50,257 tokens) in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Wraps ``tokenizers`` (.json) or ``sentencepiece`` (.model) without adding special tokens, truncating or padding.

    A byte-level tokenizer never merges whitespace or punctuation with the preceding word, so texts are split into
    segments at those boundaries. This lets a batch end inside a long text, and each distinct segment is encoded once
    and cached. Other tokenizers have no known safe split points, so each text is a single segment.
    """

    def __init__(self, suffix: str, model_bytes: bytes, batch_bytes: int = BATCH_BYTES):
        self._batch_bytes = batch_bytes
        self._known = {}
        self._memory = 0
        self._token_bytes = None
        if suffix == ".json":
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(model_bytes)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: [
                e.ids
                for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
            self.vocabulary_size = tokenizer.get_vocab_size()
            self._token_bytes = _token_bytes(json.loads(model_bytes))
        elif suffix == ".model":
            processor = SentencePieceProcessor(model_proto=model_bytes)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            self.vocabulary_size = processor.vocab_size()
        else:
            raise ValueError(
                f"a tokenizer file ends in .json or .model, not {suffix!r}"
            )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        totals = np.zeros(len(texts), np.int64)
        for segments, text_offsets in self._batches(texts):
            lengths = np.diff(self._ids_of(segments.dictionary)[1])[segments.indices]
            totals += np.diff(lengths_to_offsets(lengths)[text_offsets])
        return totals

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        id_chunks = [np.zeros(0, "<u4")]
        offsets = np.zeros(len(texts) + 1, np.int64)
        for segments, text_offsets in self._batches(texts):
            ids, id_offsets = self._ids_of(segments.dictionary)
            lengths = np.diff(id_offsets)[segments.indices]
            id_chunks.append(ids[runs(id_offsets[segments.indices], lengths)])
            offsets += lengths_to_offsets(lengths)[text_offsets]
        return np.concatenate(id_chunks), offsets

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
        """Yield dictionary-encoded segments in batches of about ``batch_bytes``, with every text's offsets into them."""
        (data, offsets), start, window_bytes = (
            to_byte_buffer(texts),
            0,
            self._batch_bytes,
        )
        while start < len(data):
            is_split = np.zeros(min(window_bytes, len(data) - start) + 1, bool)
            if self._token_bytes is not None:
                is_split[
                    _find_safe_split_points(data[start : start + len(is_split)])
                ] = True
            is_split[
                np.maximum(offsets[offsets < start + len(is_split)] - start, 0)
            ] = True
            splits = np.flatnonzero(is_split)
            if len(splits) == 1:
                window_bytes *= 2
                continue
            yield to_binary_array(
                data[start:], splits
            ).dictionary_encode(), np.searchsorted(splits[:-1], offsets - start)
            start = start + splits[-1]
            window_bytes = self._batch_bytes

    def _ids_of(self, unique_segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and offsets of the segments, encoding only cache misses."""
        if self._memory > MEMORY_BYTES:
            self._known, self._memory = (
                dict(islice(self._known.items(), len(self._known) // 2)),
                self._memory // 2,
            )
        cache = self._known
        segments = unique_segments.to_numpy(zero_copy_only=False).tolist()
        for misses in batched(
            [segment for segment in segments if segment not in cache], _PIECES_PER_CALL
        ):
            ids, offsets = (
                self._encode_apart(misses)
                if self._token_bytes is None
                else self._encode_joined(misses)
            )
            packed = ids.tobytes()
            cache.update(
                zip(
                    misses,
                    [
                        packed[start:end]
                        for start, end in pairwise((4 * offsets).tolist())
                    ],
                )
            )
            self._memory += (
                len(packed) + sum(map(len, misses)) + _OVERHEAD_PER_PIECE * len(misses)
            )
        packed, offsets = to_byte_buffer(
            pa.array([cache[segment] for segment in segments], pa.binary())
        )
        return packed.view("<u4"), offsets // 4

    def _encode_apart(self, segments: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode([segment.decode() for segment in segments])
        return np.fromiter(chain.from_iterable(encoded), "<u4"), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_joined(
        self, segments: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments, joining them where safe to cut per-call overhead; recover offsets from token byte lengths."""
        joined = b"".join(segments)
        offsets = lengths_to_offsets(list(map(len, segments)))
        can_join = np.zeros(len(joined) + 1, bool)
        can_join[_find_safe_split_points(np.frombuffer(joined, np.uint8))] = True
        ids, _ = self._encode_apart(
            [
                joined[start:end]
                for start, end in pairwise(offsets[~can_join[offsets]].tolist())
            ]
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def broadcast_encoder_factory(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[], Encoder]:
    """Read and broadcast the fixed-size tokenizer file, and return a factory that builds an encoder in each task."""
    suffix = Path(path).suffix
    model_broadcast = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: Encoder(suffix, model_broadcast.value, batch_bytes)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless this is a plain byte-level BPE that allows safe splits."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    ) != ("BPE", "ByteLevel", True):
        return None
    missing_bytes = set(ByteLevel.alphabet()).difference(model["vocab"])
    unsupported = [
        missing_bytes,
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[name]
        for token in added_tokens
        for name in ("lstrip", "rstrip", "single_word")
    ]
    unsupported += [
        len(
            _find_safe_split_points(
                np.frombuffer(f"  {token['content']}".encode(), np.uint8)
            )
        )
        for token in added_tokens
    ]
    if any(unsupported):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return positions of ASCII whitespace after definite non-whitespace, and of punctuation after a letter or digit."""
    positions = np.flatnonzero(data[2:] <= ord("?")) + 2
    current = data[positions]
    prev = data[positions - 1]
    prev2 = data[positions - 2]
    follows_non_space = (prev > ord(" ")) & (
        (prev < 0x80) | ~_MULTIBYTE_SPACE_PENULTIMATE_BYTE[prev2]
    )
    return positions[
        (WHITESPACE[current] & follows_non_space)
        | (_PUNCTUATION[current] & _LETTER_OR_DIGIT[prev])
    ]
