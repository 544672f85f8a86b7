"""Verify signature collisions exactly and find connected components, without materializing a row per pair of texts.

Candidates are distinct texts with ``id``, ``text``, ``probes``, ``entries``, ``cell`` and ``centrality`` columns. Two
candidates must be compared if a probe of one equals an index entry of the other. The cell is a blocking key that
near-duplicates tend to share, and centrality is highest for their likely source text. Both affect only performance.

Signatures are joined per cell rather than per text, so a million near-duplicates reduce to a few colliding cells. When
two cells collide, the smaller is replicated into the larger, with the replicas flagged ``is_guest``. A cell's local and
replicated texts are split into bounded-size tiles. Each tile pair is compared in one task by a shingle matrix product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema

from rosterlake.llm.corpus import materialize_with_shuffle_cleanup
from rosterlake.operators.graph import build_star_forest
from rosterlake.operators.skew import join_lookup

# Approximate limits on the text size and number of texts per tile.
TILE_BYTES = 512 * 2**10
TILE_TEXTS = 512

# A cell's tiles are numbered in four consecutive ranges: unresolved local texts, already connected local texts,
# unresolved replicas and already connected replicas. Each key names the column holding the range's exclusive end.
_PART_ENDS = {
    "own_end": "NOT is_guest AND NOT is_known",
    "known_end": "NOT is_guest AND is_known",
    "guest_end": "is_guest AND NOT is_known",
    "tiles": "is_guest AND is_known",
}

# First-pass tile pairs: each local tile is compared with itself and its neighbors in a binary tree, and each replica
# tile with one local tile. This covers every pair in a cell with a single local tile.
_FIRST_PARTNERS = """
    if(tile >= own_end, array(tile % own_end), array_union(
        filter(array(tile DIV 2, 2 * tile, 2 * tile + 1), other -> other < own_end),
        sequence(tile, tiles - 1, own_end)))
"""

# All required tile pairs. A pair is skipped if both tiles hold replicas or both hold already connected texts.
_ALL_PARTNERS = """
    CASE
        WHEN tile < own_end THEN sequence(0, tiles - 1)
        WHEN tile < known_end THEN array_remove(sequence(0, own_end), own_end)
            || array_remove(sequence(known_end, guest_end), guest_end)
        WHEN tile < guest_end THEN sequence(0, known_end - 1)
        ELSE array_remove(sequence(0, own_end), own_end)
    END
"""

_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Similarity:
    """Match criteria: two texts link if their shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    A shingle is ``shingle_words`` consecutive words, after splitting on ASCII whitespace and lowercasing A to Z. A
    shorter text forms a single shingle. A text with no words has no shingles and matches nothing.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the similarity is from 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's distinct shingles as unhashed word tuples."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def find_connected_components(
    candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each ``id`` to ``component``, the minimum id in its connected component. Component roots are omitted.

    A linear first pass resolves single-tile cells and connects most of each larger cell. It replicates the most
    central text to every local tile, because near-duplicates often match their source but not each other. A second
    pass compares the remaining pairs. The cost of a near-duplicate group is therefore linear in its size; only texts
    that collide with a large group without matching it must be compared with all of its tiles.
    """
    members = materialize_with_shuffle_cleanup(
        _assign_cells(candidates.withColumn("copies", lit(1)))
    )
    tiled = _assign_tiles(members)
    with_centres = tiled.withColumn(
        "tile", expr("explode(if(is_centre, sequence(0, own_end - 1), array(tile)))")
    )
    forest = build_star_forest(
        _compare(with_centres, _FIRST_PARTNERS, similarity).dropna()
    )

    multi_tile = tiled.where("own_end > 1").join(
        forest, col("id") == col("node"), "left"
    )
    unresolved = materialize_with_shuffle_cleanup(
        multi_tile.select(*members.columns, coalesce("parent", "id").alias("component"))
    )
    if not unresolved.isEmpty():
        links = _compare(
            _assign_tiles(_flag_dominant_component(unresolved)).repartition("id"),
            _ALL_PARTNERS,
            similarity,
        )
        forest = build_star_forest(
            links.dropna().select("node", "parent").union(forest)
        )
    return forest.toDF("id", "component")


def count_candidate_links(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``n_links`` for each linked ``id``: the sum of ``copies`` over all candidates that it matches.

    No comparison can be skipped, so the cost is quadratic in the size of a near-duplicate group.
    """
    links = _compare(
        _assign_tiles(
            materialize_with_shuffle_cleanup(_assign_cells(candidates))
        ).repartition("id"),
        _ALL_PARTNERS,
        similarity,
    )
    return links.groupBy(col("node").alias("id")).agg(F.sum("links").alias("n_links"))


def _assign_cells(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to its own ``cell`` and replicate it to every larger cell that collides with that cell."""
    probes, entries = (
        candidates.select(
            explode(side).alias("signature"), col("cell").alias(side)
        ).distinct()
        for side in ("probes", "entries")
    )
    collisions = probes.join(entries, "signature").where("probes != entries")
    pairs = collisions.selectExpr(
        "least(probes, entries) AS one", "greatest(probes, entries) AS other"
    ).distinct()
    cell_sizes = materialize_with_shuffle_cleanup(candidates.groupBy("cell").count())
    for side in ("one", "other"):
        pairs = pairs.join(cell_sizes.toDF(side, f"{side}_size"), side)
    target_cells = pairs.selectExpr(
        "if(one_size >= other_size, one, other) AS host",
        "if(one_size >= other_size, other, one) AS cell",
    )
    local = candidates.selectExpr(
        "id",
        "text",
        "copies",
        "centrality",
        "cell",
        "false AS is_guest",
        "false AS is_known",
    )
    replicas = local.join(target_cells, "cell").withColumns(
        {"cell": col("host"), "is_guest": lit(True)}
    )
    return local.unionByName(replicas.drop("host"))


def _flag_dominant_component(members: DataFrame) -> DataFrame:
    """Set ``is_known`` on the rows that belong to the most frequent ``component`` in their cell."""
    sizes = members.groupBy("cell", "component").count()
    dominant = materialize_with_shuffle_cleanup(
        sizes.groupBy("cell").agg(
            F.max(struct("count", "component")).alias("commonest")
        )
    )
    joined = join_lookup(members, dominant, "cell", "inner")
    return materialize_with_shuffle_cleanup(
        joined.withColumn("is_known", col("component") == col("commonest.component"))
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each row to a ``tile`` in its range, dropping single-row cells. Adds ``is_centre`` and ``_PART_ENDS``."""
    weight = f"greatest(octet_length(text), {TILE_BYTES // TILE_TEXTS})"
    tile_counts = [
        f"ceil(sum(if({predicate}, {weight}, 0)) / {TILE_BYTES})"
        for predicate in _PART_ENDS.values()
    ]
    ends = [
        expr(" + ".join(tile_counts[: i + 1])).alias(end)
        for i, end in enumerate(_PART_ENDS)
    ]
    rank_key = struct((~col("is_guest")).alias("is_own"), "centrality", "id")
    layouts = members.groupBy("cell").agg(
        count("*").alias("seats"), F.max(rank_key).alias("centre"), *ends
    )
    when_clauses = (
        f"WHEN {predicate} THEN {start} + pmod(xxhash64(id), {end} - {start})"
        for start, (end, predicate) in zip([0, *_PART_ENDS], _PART_ENDS.items())
    )
    with_layout = join_lookup(
        members,
        materialize_with_shuffle_cleanup(layouts.where("seats > 1")),
        "cell",
        "inner",
    )
    tile = expr(f"CASE {' '.join(when_clauses)} END")
    return with_layout.withColumns(
        {"tile": tile, "is_centre": rank_key == col("centre")}
    )


def _compare(placed: DataFrame, partners: str, similarity: Similarity) -> DataFrame:
    """Compare each tile with its ``partners`` and return one row per tile pair and linked text (``node``).

    ``parent`` is the smallest id reachable within the tile pair, or null if that is the node itself. ``links`` is
    the sum of ``copies`` over the node's matches within the tile pair.
    """
    comparison_rows = placed.selectExpr(
        "*", f"explode({partners}) AS partner"
    ).selectExpr(
        "concat_ws(' ', cell, least(tile, partner), greatest(tile, partner)) AS comparison",
        "id",
        "tile - partner AS side",
        "binary(text) AS text",
        "copies",
    )
    schema = placed.selectExpr(
        "id AS node", "id AS parent", "0L AS links"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        links = (
            link
            for _, group in groupby(rows, itemgetter(0))
            for link in _compare_tiles(list(group), similarity)
        )
        for link_batch in batched(links, 10_000):
            yield pa.record_batch(list(zip(*link_batch)), schema=arrow_schema)

    sorted_rows = comparison_rows.repartition("comparison").sortWithinPartitions(
        "comparison", "id"
    )
    return materialize_with_shuffle_cleanup(
        sorted_rows.mapInArrow(compare_partition, schema)
    )


def _compare_tiles(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    """Return (node, parent, links) tuples for one tile pair. Rows must be sorted by id; side 0 is a self-comparison."""
    _, ids, sides, texts, weights = zip(*rows)
    left = np.flatnonzero(np.array(sides) <= 0)
    right = np.flatnonzero(np.array(sides) >= 0)
    if len(rows) == 1 or not (len(left) and len(right)):
        return []
    shingle_sets = [similarity.shingles(text) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    weights = np.array(weights)

    overlap = _intersection_sizes(
        [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
    )
    is_match = 100 * overlap >= similarity.percent * np.maximum(
        sizes[left, None] + sizes[right] - overlap, 1
    )
    row, column = np.nonzero(is_match if sides[0] else np.triu(is_match, 1))
    src = np.concatenate([left[row], right[column]])
    dst = np.concatenate([right[column], left[row]])

    root = np.arange(len(ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]
    n_links = np.bincount(src, weights[dst], len(ids))
    return [
        (ids[i], ids[root[i]] if root[i] != i else None, int(n_links[i]))
        for i in np.flatnonzero(n_links)
    ]


def _intersection_sizes(left: list[set], right: list[set]) -> np.ndarray:
    if min(len(left), len(right)) <= 8:
        return np.array([[len(a if a is b else a & b) for b in right] for a in left])
    vocabulary = {
        shingle: code
        for code, shingle in enumerate(set().union(*left) & set().union(*right))
    }
    encoded = [
        [vocabulary[shingle] for shingle in shingles if shingle in vocabulary]
        for shingles in left + right
    ]
    row = np.repeat(np.arange(len(encoded)), [len(shingles) for shingles in encoded])
    chunk_ids, column = np.divmod(
        np.concatenate(encoded).astype(np.int64), _SHINGLES_PER_PRODUCT
    )
    overlap = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in np.unique(chunk_ids):
        incidence = np.zeros(
            (len(encoded), min(len(vocabulary), _SHINGLES_PER_PRODUCT)), np.float32
        )
        incidence[row[chunk_ids == chunk_id], column[chunk_ids == chunk_id]] = 1
        overlap += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlap
