"""Exact Jaccard similarity self-join of documents, using partition-based (pigeonhole) filtering.

Based on Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). Matching sets differ
in at most H shingles. Shingles are hashed into segments, whose number depends on the size band of the smaller set.
The larger set allocates a budget of H + 1 probe units across its segments: the first unit in a segment retrieves all
sets with an identical subset, and the second retrieves all whose subset differs by one shingle. Any set that is not
retrieved differs in more than H shingles and cannot match.

Units are allocated to the most selective segments according to corpus-wide counts, which avoids boilerplate. Most
documents can allocate their whole budget without a collision, so they are pruned without rereading their text.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, sha2, unhex

from rosterlake.llm.census import count_keys_across_blocks
from rosterlake.llm.corpus import (
    select_by_row_keys,
    row_key,
    materialize_with_shuffle_cleanup,
    text_or_empty,
)
from rosterlake.llm.linking import (
    Similarity,
    count_candidate_links,
    find_connected_components,
)
from rosterlake.llm.words import lengths_to_offsets, mix64, split_lowercase_words, runs
from rosterlake.operators.skew import join_lookup
from rosterlake.sources.scratch import materialize_with_cleanup

# Size band b contains the sets with 4^b to 4^(b + 1) - 1 shingles.
_BAND_STARTS = 4 ** np.arange(18)

# Without extra segments, a small set would occasionally have to probe an empty segment, which matches many sets.
_SPARE_SEGMENTS = 8

_REPORT_SCHEMA = """
    row_key struct<doc_id: long, text_hash: long>, n_shingles long,
    text string, cell long, centrality double, probes array<long>, entries array<long>
"""


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id) for each row.

    Every link is found and verified against the actual words. ``count_links`` adds ``n_links``, the number of other
    rows that each row matches directly. Unlike finding components, this requires comparing all pairs within a group.

    Null, empty and blank texts have no shingles and form singleton components. Rows with a null id match nothing
    and get a null component. Repeated rows are treated as ordinary duplicates. Texts are never truncated.
    """
    return materialize_with_cleanup(
        partial(_assign_components, documents, similarity, count_links)
    ).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per component, the one with the smallest id. Rows with no words or a null id are retained."""
    components = materialize_with_cleanup(
        partial(_assign_components, documents, similarity, False)
    )
    return select_by_row_keys(documents, components.filter("doc_id <=> component_id"))


def _assign_components(
    documents: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    texts = documents.select(row_key(), text_or_empty())
    build_signatures = partial(_Signatures, similarity)
    reports = count_keys_across_blocks(
        texts, build_signatures, _REPORT_SCHEMA, keys_per_byte=0.25
    )
    reports = materialize_with_shuffle_cleanup(
        reports.withColumn("digest", unhex(sha2("text", 256)))
    )

    # Deduplicate identical texts so that each is compared only once, under its smallest id.
    first = expr(
        "min_by(struct(row_key.doc_id AS id, text, cell, centrality, probes, entries), row_key)"
    )
    distinct = (
        reports.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(first.alias("first"), count("*").alias("n"))
    )
    candidates = materialize_with_shuffle_cleanup(
        distinct.selectExpr("first.*", "digest", "n AS copies")
    )

    components = candidates.select("digest", "id", "copies").join(
        find_connected_components(candidates, similarity), "id", "left"
    )
    columns = [
        "row_key.doc_id",
        "n_shingles",
        coalesce("component", "id", "row_key.doc_id").alias("component_id"),
    ]
    if count_links:
        components = components.join(
            count_candidate_links(candidates, similarity), "id", "left"
        )
        columns.append(expr("zeroifnull(n_links) + zeroifnull(copies - 1) AS n_links"))

    rows = reports.select("row_key", "n_shingles", "digest")
    labeled = join_lookup(
        rows.filter("digest IS NOT NULL"), components, "digest", "inner"
    )
    return labeled.unionByName(
        rows.filter("digest IS NULL"), allowMissingColumns=True
    ).select(*columns, "row_key")


def _hash_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the number of hashes per text."""
    words = split_lowercase_words(texts)
    is_shingle_start = (
        words.remaining() >= np.minimum(width, words.counts)[words.owners]
    )
    shingles = words.shingles(width)[is_shingle_start]
    doc_indices = words.owners[is_shingle_start]
    for start, end in pairwise(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return shingles[is_first], np.bincount(doc_indices[is_first], minlength=len(texts))


def _scale_sizes(sizes: np.ndarray, factor: Fraction) -> np.ndarray:
    return sizes * factor.numerator // factor.denominator


def allocate_segment_units(
    first_costs: np.ndarray, second_costs: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate ``budget`` probe units, zero to two per segment, given the cost of each segment's first and second unit.

    If the second unit is cheaper than the first, both are assigned their mean cost. Greedy selection is then optimal
    except for the last unit.
    """
    mean_costs = (first_costs + second_costs) / 2
    unit_costs = np.column_stack(
        [np.minimum(first_costs, mean_costs), np.maximum(second_costs, mean_costs)]
    ).ravel()
    return np.bincount(
        np.argsort(unit_costs, kind="stable")[:budget] // 2, minlength=len(mean_costs)
    )


class _Signatures:
    """Signatures for a block of documents: segment subsets (even keys) and their one-shingle deletions (odd keys).

    Each document has one signature group for its own size band and one for each lower band that may contain a match.
    Group g belongs to document ``visitor[g]``. Its subsets start at ``segment_bounds[g]`` and its deletions at
    ``deletion_bounds[g]``.
    """

    def __init__(self, similarity: Similarity, block: pa.Table):
        threshold = Fraction(similarity.percent, 100)
        shingles, sizes = _hash_shingle_sets(block["text"], similarity.shingle_words)
        self.block, self.sizes = block, sizes

        own_band = np.searchsorted(_BAND_STARTS, sizes, "right") - 1
        lowest_band = (
            np.searchsorted(_BAND_STARTS, -_scale_sizes(-sizes, threshold), "right") - 1
        )
        has_id = (
            block["row_key"]
            .combine_chunks()
            .field("doc_id")
            .is_valid()
            .to_numpy(zero_copy_only=False)
        )
        band_counts = np.where(has_id & (sizes > 0), own_band - lowest_band + 1, 0)
        self.visitor = np.repeat(np.arange(len(sizes)), band_counts)
        band = runs(lowest_band, band_counts)
        size = sizes[self.visitor]
        max_size = _BAND_STARTS[band + 1] - 1

        # Each budget is the maximum symmetric difference with a matching set, plus one. probing_units covers the
        # sets in the band that are no larger than the document; hiding_units covers sets of any size.
        self.probing_units = (
            _scale_sizes(
                size + np.minimum(size, max_size), (1 - threshold) / (1 + threshold)
            )
            + 1
        )
        self.hiding_units = np.where(
            band == own_band[self.visitor], _scale_sizes(size, 1 / threshold - 1) + 1, 0
        )

        segment_counts = (
            3 * _scale_sizes(max_size, 1 / threshold - 1) // 4 + _SPARE_SEGMENTS
        )
        self.segment_bounds = lengths_to_offsets(segment_counts)
        self.deletion_bounds = lengths_to_offsets(size)
        shingles = shingles[runs(lengths_to_offsets(sizes)[self.visitor], size)]
        local_segment = (
            (shingles >> 33).astype(np.int64) * np.repeat(segment_counts, size)
        ) >> 31
        self.segment = np.repeat(self.segment_bounds[:-1], size) + local_segment
        hash_sums = mix64(
            np.repeat(band << 32, segment_counts) + runs(0, segment_counts)
        )
        np.add.at(hash_sums, self.segment, shingles)
        self.keys = np.concatenate(
            [mix64(hash_sums) << 1, mix64(hash_sums[self.segment] - shingles) << 1 | 1]
        )

    def report(self, counts: np.ndarray, paired_counts: np.ndarray) -> pa.Table:
        """Return one row per document. Candidate columns are null for documents that cannot have a match."""
        split = [self.segment_bounds[-1]]
        subsets, deletions = np.split(self.keys.view(np.int64), split)
        n_exact, (n_longer, n_shorter) = np.split(counts, split)[0] - 1, np.split(
            paired_counts, split
        )
        n_near = n_longer + np.bincount(self.segment, n_shorter, len(subsets))
        is_nonempty = np.bincount(self.segment, minlength=len(subsets)) > 0
        zero_cost_units = np.diff(
            lengths_to_offsets((n_exact == 0) * (1 + (n_near == 0)))[
                self.segment_bounds
            ]
        )

        cells, centralities, probes, entries = (
            [None] * len(self.sizes) for _ in range(4)
        )
        for group in np.flatnonzero(
            zero_cost_units < np.maximum(self.probing_units, self.hiding_units)
        ):
            segs = slice(*self.segment_bounds[group : group + 2])
            dels = slice(*self.deletion_bounds[group : group + 2])
            doc_idx = self.visitor[group]
            units = allocate_segment_units(
                n_exact[segs], n_near[segs], self.probing_units[group]
            )
            probe_keys = [
                subsets[segs][(units > 0) & (n_exact[segs] > 0)],
                subsets[segs][(units > 1) & (n_longer[segs] > 0)] ^ 1,
                deletions[dels][
                    (units[self.segment[dels] - segs.start] > 1) & (n_shorter[dels] > 0)
                ]
                ^ 1,
            ]
            probes[doc_idx] = np.concatenate(
                probe_keys
                if probes[doc_idx] is None
                else [probes[doc_idx], *probe_keys]
            )
            if zero_cost_units[group] < self.hiding_units[group]:
                index_keys = [
                    subsets[segs][n_exact[segs] + n_longer[segs] > 0],
                    deletions[dels][n_shorter[dels] > 0],
                ]
                entries[doc_idx] = np.concatenate(index_keys)
            collision_counts = n_exact[segs][is_nonempty[segs]]
            cells[doc_idx] = _select_representative_subset(
                subsets[segs][is_nonempty[segs]], collision_counts
            )
            centralities[doc_idx] = np.log1p(collision_counts).mean()

        candidate_indices = pa.array(
            [None if cell is None else row for row, cell in enumerate(cells)],
            pa.int64(),
        )
        columns = {
            "row_key": self.block["row_key"],
            "n_shingles": self.sizes,
            "text": self.block["text"].take(candidate_indices),
            "cell": pa.array(cells, pa.int64()),
            "centrality": pa.array(centralities, pa.float64()),
            "probes": pa.array(probes, pa.list_(pa.int64())),
            "entries": pa.array(entries, pa.list_(pa.int64())),
        }
        return pa.table(columns)


def _select_representative_subset(
    subsets: np.ndarray, collision_counts: np.ndarray
) -> int:
    """Return the smallest subset key whose collision count is within a factor of two of the nonzero median.

    This favors keys shared by near-duplicates over keys that come from boilerplate.
    """
    nonzero_counts = np.sort(collision_counts[collision_counts > 0])
    median = nonzero_counts[len(nonzero_counts) // 2] if len(nonzero_counts) else 0
    return int(
        subsets[
            (collision_counts >= median / 2) & (collision_counts <= median * 2)
        ].min()
    )
