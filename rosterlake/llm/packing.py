"""Pack documents into training sequences of several allowed lengths, using best-fit decreasing bin packing.

Pieces are processed longest first. Each goes into the open sequence, of any length, that would have the least capacity
left. If it fits in none, a new sequence is opened at the length with the lowest cost per token that fits it. Finally,
each sequence is resized to the cheapest length that fits its contents (based on Friesen and Langston, "Variable Sized
Bin Packing", 1986). Pieces are hash-partitioned into pools of bounded size, and each pool is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, pmod, xxhash64

from rosterlake.llm.corpus import doc_id
from rosterlake.sources.scratch import materialize

# Cost in tokens of each sequence length: a fixed overhead, the length itself and a quadratic term for attention.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096, 8192)
}

PIECES_PER_POOL = 16_384

_PLACEMENT_SCHEMA = """
    doc_id long, token_start long, n_tokens long,
    sequence_id long, position long, sequence_tokens long, capacity long
"""


def pack_sequences(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack documents (``doc_id``, ``n_tokens``) into sequences whose allowed lengths are the keys of ``costs``.

    Returns one row per piece, with its ``doc_id``, its token range (``token_start``, ``n_tokens``), its placement
    (``sequence_id``, ``position``), and the sequence's ``sequence_tokens`` and ``capacity``. Sequence ids are unique
    but not consecutive. The result is independent of input partitioning.

    Only documents that exceed the maximum length are split, into pieces of that length plus a remainder. Documents
    with a zero or null token count are skipped. Duplicate rows and null ids are packed normally. Ties are broken by
    ascending id.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    costs, max_length = dict(costs), max(costs)
    doc_counts = (
        doc_lengths.filter("n_tokens > 0")
        .groupBy(doc_id(), col("n_tokens").cast("long").alias("length"))
        .count()
    )
    documents = materialize(doc_counts)
    n_pieces = (
        documents.agg(F.sum(col("count") * ceil(col("length") / max_length))).first()[0]
        or 1
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("token_start", "ascending"),
            ]
        )
        seq_ids, positions, used, capacities = pack_best_fit(
            pool["n_tokens"].to_pylist(), costs
        )
        columns = {name: pool[name] for name in ("doc_id", "token_start", "n_tokens")}
        placements = {
            "sequence_id": (pool["pool"][0].as_py() << 32) + seq_ids,
            "position": positions,
        }
        return pa.table(
            {
                **columns,
                **placements,
                "sequence_tokens": used[seq_ids],
                "capacity": capacities[seq_ids],
            }
        )

    return (
        documents.selectExpr("*", "explode(sequence(1, count)) AS copy")
        .selectExpr(
            "*", f"explode(sequence(0L, length - 1, {max_length})) AS token_start"
        )
        .select(
            pmod(
                xxhash64("doc_id", "length", "copy", "token_start"),
                math.ceil(n_pieces / pieces_per_pool),
            ),
            "doc_id",
            "token_start",
            least(col("length") - col("token_start"), lit(max_length)),
        )
        .toDF("pool", "doc_id", "token_start", "n_tokens")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Pack pieces in the given order using best fit.

    Returns each piece's sequence id and position, and each sequence's token count and capacity.
    """
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    seq_ids = []
    positions = []
    used = []
    open_bins = []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            remaining, seq_id = open_bins.pop(best_fit_idx)
        else:
            remaining = next(length for length in by_unit_cost if length >= size)
            seq_id = len(used)
            used.append(0)
        seq_ids.append(seq_id)
        positions.append(used[seq_id])
        used[seq_id] += size
        if remaining > size:
            insort(open_bins, (remaining - size, seq_id))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    capacities = [
        next(length for length in by_cost if length >= n_tokens) for n_tokens in used
    ]
    return tuple(
        np.array(values, np.int64) for values in (seq_ids, positions, used, capacities)
    )
