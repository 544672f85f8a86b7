"""Compute corpus-wide frequencies of each document's hash keys without exploding to one row per key.

Signature methods produce about one key per word, and nearly all keys are unique. Documents are hash-partitioned
into blocks. Each block sends its distinct keys to shards as packed arrays (four bytes per key), and each shard
responds with the totals in the same order. Even a hot key in a third of all documents costs one entry per block.

With millions of shards, a block would average less than one key per shard, and a shard would receive a hot key from
every block. Keys are therefore routed through enough hops that no sender addresses more than ``MAX_FAN_OUT``
receivers. A relay merges requests from several senders for a shard range, sums their counts and forwards them.
Responses follow the reverse path. This keeps array and group sizes independent of corpus size.

Keys are truncated for the shuffle, so collisions can cause overcounting but never undercounting. A count of one
therefore guarantees that no other document contains the key.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.llm.words import BATCH_BYTES, to_binary_array, to_byte_buffer

KEYS_PER_SHARD = 2_000_000

# At one key per word, one hop handles about 30 GB of text, and two handle over 100 TB.
MAX_FAN_OUT = 4096

# ``shard`` is the first shard of the destination range.
_REQUEST_SCHEMA = (
    "shard long, sender long, low_bytes binary, top_bytes binary, counts binary"
)
_RESPONSE_SCHEMA = "shard long, sender long, counts binary, twins binary"

# Counts are quantized to one byte: exact up to about 12, and rounded up by at most 10% above that.
_COUNT_BY_LEVEL = np.maximum(
    np.arange(256), np.floor(12 * 1.09 ** np.arange(-12.0, 244)) * (np.arange(256) > 12)
)


class BlockKeys(Protocol):
    """The hash ``keys`` (uint64) of a block of documents. They must not depend on row order within the block."""

    keys: np.ndarray

    def report(self, counts: np.ndarray, sibling_counts: np.ndarray) -> pa.Table:
        """Build the block's result from the counts of each key and its sibling (the key with its lowest bit flipped)."""


def count_keys_across_blocks(
    texts: DataFrame,
    extract_keys: Callable[[pa.Table], BlockKeys],
    schema: str,
    keys_per_byte: float,
) -> DataFrame:
    """Count keys across ``texts`` (``row_key``, ``text``) and return each block's ``report`` output in ``schema``.

    ``keys_per_byte`` is a rough estimate of keys per byte of text, used to choose the number of shards.
    """
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / BATCH_BYTES)
    num_shards = math.ceil(total_bytes * keys_per_byte / KEYS_PER_SHARD)
    spans = plan_routing_hops(num_shards)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def truncate_keys(keys: np.ndarray) -> np.ndarray:
        return (((keys >> 32) * num_shards) & 0xFFFFFFFF00000000) | (keys & 0xFFFFFFFF)

    def build_requests(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            truncate_keys(extract_keys(block).keys), return_counts=True
        )
        return _encode_requests(block["block"][0], keys, counts, spans[0])

    def build_report(block: pa.Table, responses: pa.Table) -> pa.Table:
        block_keys, responses = extract_keys(block), responses.sort_by("shard")
        inverse = np.unique(truncate_keys(block_keys.keys), return_inverse=True)[1]
        counts = (
            _COUNT_BY_LEVEL[to_byte_buffer(responses[name])[0][inverse]]
            for name in ("counts", "twins")
        )
        return block_keys.report(*counts).cast(arrow_schema)

    block_groups = (
        texts.withColumn("block", pmod(xxhash64("row_key"), num_blocks))
        .repartition("block")
        .groupBy("block")
    )
    responses_df = _answers(
        block_groups.applyInArrow(build_requests, _REQUEST_SCHEMA), spans
    )
    return block_groups.cogroup(responses_df.groupBy("sender")).applyInArrow(
        build_report, schema
    )


def plan_routing_hops(num_shards: int) -> list[int]:
    """Return the number of shards each receiver covers at each hop. The last hop addresses individual shards."""
    num_hops = next(
        num_hops for num_hops in count(1) if MAX_FAN_OUT**num_hops >= num_shards
    )
    fan_out = next(fan_out for fan_out in count(1) if fan_out**num_hops >= num_shards)
    return [fan_out**hop for hop in reversed(range(num_hops))]


def _answers(questions: DataFrame, spans: list[int]) -> DataFrame:
    """Recursively route requests addressed to ranges of ``spans[0]`` shards, returning one response per request."""
    span, *remaining_spans = spans
    if not remaining_spans:
        return questions.groupBy("shard").applyInArrow(
            _process_requests, _RESPONSE_SCHEMA
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, inverse = np.unique(_decode_request_keys(requests), return_inverse=True)
        totals = np.bincount(
            inverse, _COUNT_BY_LEVEL[to_byte_buffer(requests["counts"])[0]]
        )
        return _encode_requests(requests["relay"][0], keys, totals, remaining_spans[0])

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        inverse, responses = np.unique(
            _decode_request_keys(requests), return_inverse=True
        )[1], responses.sort_by("shard")
        return _encode_responses(
            requests,
            *(
                to_byte_buffer(responses[name])[0][inverse]
                for name in ("counts", "twins")
            ),
        )

    # Each range has as many relays as shards, so a relay receives as many keys as a shard would.
    routed_df = questions.withColumn("relay", col("sender") % span)
    relay_groups = routed_df.repartition("shard", "relay").groupBy("shard", "relay")
    responses_df = _answers(
        relay_groups.applyInArrow(forward_requests, _REQUEST_SCHEMA), remaining_spans
    )
    response_groups = responses_df.withColumn(
        "range", col("shard") - col("shard") % span
    ).groupBy("range", "sender")
    return relay_groups.cogroup(response_groups).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _encode_requests(
    sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Pack sorted, truncated keys into one row per range of ``span`` shards, relative to the start of the range."""
    shard = (keys >> 32) // span * span
    key_bytes = (
        (keys - (shard << 32)).astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    )
    top_width = 1 + math.ceil((span - 1).bit_length() / 8)
    offsets = np.append(
        np.flatnonzero(np.diff(shard.view(np.int64), prepend=-1)), len(keys)
    )
    columns = {
        "shard": shard.view(np.int64)[offsets[:-1]],
        "sender": pa.repeat(sender, len(offsets) - 1),
        "low_bytes": to_binary_array(key_bytes[:, :3].ravel(), 3 * offsets),
        # The keys are sorted, so their top bytes repeat. Stored separately, they compress very well in the shuffle.
        "top_bytes": to_binary_array(
            key_bytes[:, 3 : 3 + top_width].ravel(), top_width * offsets
        ),
        "counts": to_binary_array(_quantize_counts(counts), offsets),
    }
    return pa.table(columns)


def _decode_request_keys(questions: pa.Table) -> np.ndarray:
    """Decode the truncated keys of all requests for one shard range into a flat array."""
    low_bytes = to_byte_buffer(questions["low_bytes"])[0].reshape(-1, 3)
    top_bytes = to_byte_buffer(questions["top_bytes"])[0].reshape(len(low_bytes), -1)
    key_bytes = np.column_stack(
        [
            low_bytes,
            top_bytes,
            np.zeros((len(low_bytes), 5 - top_bytes.shape[1]), np.uint8),
        ]
    )
    return key_bytes.view("<u8").ravel() + (questions["shard"][0].as_py() << 32)


def _encode_responses(
    questions: pa.Table, counts: np.ndarray, twins: np.ndarray
) -> pa.Table:
    """Split flat arrays of quantized key and sibling counts into one response row per request."""
    offsets = to_byte_buffer(questions["counts"])[1]
    count_columns = {
        "counts": to_binary_array(counts, offsets),
        "twins": to_binary_array(twins, offsets),
    }
    return pa.table(
        {"shard": questions["shard"], "sender": questions["sender"], **count_columns}
    )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    levels = np.minimum(counts, 12).astype(np.uint8)
    large_indices = np.flatnonzero(counts > 12)
    levels[large_indices] = np.searchsorted(_COUNT_BY_LEVEL[:-1], counts[large_indices])
    return levels


def _process_requests(questions: pa.Table) -> pa.Table:
    low_bytes, top_bytes, levels = (
        to_byte_buffer(questions[name])[0]
        for name in ("low_bytes", "top_bytes", "counts")
    )
    keys = np.column_stack([low_bytes.reshape(-1, 3), top_bytes]).view("<u4").ravel()
    counts = np.empty_like(levels)
    sibling_counts = np.empty_like(levels)
    # Process one eighth of the key space at a time to keep temporary arrays small.
    for indices in (np.flatnonzero(top_bytes >> 5 == bucket) for bucket in range(8)):
        sibling_pairs, pair_indices = np.unique(keys[indices] >> 1, return_inverse=True)
        slots = 2 * pair_indices + (keys[indices] & 1)
        totals = _quantize_counts(
            np.bincount(slots, _COUNT_BY_LEVEL[levels[indices]], 2 * len(sibling_pairs))
        )
        counts[indices], sibling_counts[indices] = totals[slots], totals[slots ^ 1]
    return _encode_responses(questions, counts, sibling_counts)
