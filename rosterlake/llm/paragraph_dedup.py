"""Remove paragraphs and passages that also appear in a document with a smaller id.

A paragraph is a line, or a run of lines that are each below the minimum paragraph length. MinHash LSH banding generates
candidate pairs, which are verified by exact Jaccard similarity. Each connected component of matching paragraphs is
kept only in the document with the smallest id.

Banding cannot detect a passage embedded within a line, because it does not form its own paragraph. Such passages are
found through short excerpts at content-defined positions (winnowing; Schleimer et al., 2003). Documents that share a
long passage select the same excerpts from it, and identical excerpts form a component. Each excerpt is then extended
word by word into its context (the words on either side) for as long as it matches an earlier document.
All occurrences of an excerpt are extended in one task. Hot keys that would fill a shuffle partition on their own are
extended with aggregations and joins instead, which gives the same result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from rosterlake.llm.census import count_keys_across_blocks
from rosterlake.llm.corpus import (
    row_key,
    materialize_with_shuffle_cleanup,
    text_or_empty,
)
from rosterlake.llm.linking import Similarity, find_connected_components
from rosterlake.llm.words import (
    WHITESPACE,
    Words,
    lengths_to_offsets,
    mix64,
    split_lowercase_words,
    runs,
)
from rosterlake.operators.skew import hot_key_filter, join_lookup
from rosterlake.sources.scratch import materialize_with_cleanup

# ``start`` and ``end`` are word offsets. ``reach`` is the context length in words, negative before the excerpt.
_REPORT_SCHEMA = """
    row_key struct<doc_id: long, text_hash: long>, start long, end long,
    id binary, text binary, cell long, centrality double, bands array<long>,
    before struct<reach: int, text: binary>, after struct<reach: int, text: binary>
"""
_SIDES = ("before", "after")
_SPAN_COLUMNS = ("row_key", "start", "end", "kept_in")
_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("kept_in", pa.int64())]
)


@dataclass(frozen=True)
class DedupRules:
    """Thresholds for paragraph and passage deduplication.

    Paragraphs of at least ``paragraph_words`` are duplicates if they match under ``similarity``. A pair exactly at
    the threshold is detected with probability ``recall``, using at most ``max_hashes`` hash functions. Verbatim
    passages of at least ``passage_words``, and duplicate texts of any length, are always removed in full. No other
    match shorter than ``excerpt_words`` is removed, so an isolated line of boilerplate leaves a document unchanged.
    """

    similarity: Similarity = Similarity()
    paragraph_words: int = 25
    recall: float = 0.999
    max_hashes: int = 96
    passage_words: int = 50
    excerpt_words: int = 32

    def __post_init__(self):
        min_words = min(self.paragraph_words, self.excerpt_words)
        if (
            min_words < self.similarity.shingle_words
            or self.passage_words < self.excerpt_words
        ):
            raise ValueError(
                "paragraphs and excerpts must hold a shingle, and a passage must hold an excerpt"
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) meeting the target recall, with the most rows to minimize false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_probability = 1 - (self.similarity.percent / 100) ** rows_per_band
            for bands in range(1, self.max_hashes // rows_per_band + 1):
                if miss_probability**bands <= 1 - self.recall:
                    return bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hash functions cannot reach a recall of {self.recall}"
        )


def remove_repeated_paragraphs(
    documents: DataFrame, rules: DedupRules = DedupRules()
) -> DataFrame:
    """Remove duplicate paragraphs and passages across documents.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_removed`` (the span count), ``removed_bytes``
    and ``spans``. Each span has UTF-8 byte offsets ``start`` and ``end`` into the original text, and ``kept_in``, the
    document that retains the beginning of the span. Spans that overlap or are separated only by whitespace are merged.

    Repeats within one document, including duplicate rows, cause no removals. Null and empty texts are unchanged.
    Rows with a null id are unchanged and cause no removals from other rows. Input texts are never truncated.
    """
    removals = materialize_with_cleanup(
        partial(_find_duplicate_spans, documents, rules)
    )
    texts = documents.select(row_key(), col("text").cast("string").cast("binary")).join(
        removals, "row_key", "left"
    )
    schema = "doc_id long, text binary, spans array<struct<start: long, end: long, kept_in: long>>"
    return (
        texts.select("row_key.doc_id", "text", "spans")
        .mapInArrow(_remove_spans, schema)
        .selectExpr(
            "doc_id",
            "string(text) AS text",
            "bigint(size(spans)) AS n_removed",
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS removed_bytes",
            "spans",
        )
    )


def _find_duplicate_spans(documents: DataFrame, rules: DedupRules) -> DataFrame:
    """Return the sorted, possibly overlapping word ``spans`` to remove for each ``row_key`` that has any."""
    texts = documents.filter("doc_id IS NOT NULL").select(row_key(), text_or_empty())
    units = materialize_with_shuffle_cleanup(
        count_keys_across_blocks(
            texts, partial(_DedupUnits, rules), _REPORT_SCHEMA, keys_per_byte=0.06
        )
    )
    first = min_by(
        struct("row_key.doc_id", "text", "cell", "centrality", "bands"), "row_key"
    ).alias("first")
    paragraphs = materialize_with_shuffle_cleanup(
        units.filter("cell IS NOT NULL")
        .groupBy("id")
        .agg(first)
        .select("id", "first.*")
    )

    candidates = paragraphs.selectExpr(
        "id", "text", "cell", "centrality", "bands AS probes", "bands AS entries"
    )
    linked = paragraphs.join(
        find_connected_components(candidates, rules.similarity), "id", "left"
    )
    clustered = materialize_with_shuffle_cleanup(
        linked.select("id", "doc_id", coalesce("component", "id").alias("component"))
    )
    min_doc_ids = materialize_with_shuffle_cleanup(
        clustered.groupBy("component").agg(F.min("doc_id").alias("kept_in"))
    )
    canonical_docs = join_lookup(clustered, min_doc_ids, "component", "inner").select(
        "id", "kept_in"
    )
    occurrences = units.filter("cell IS NOT NULL").select(
        "id", "row_key", "start", "end"
    )

    labeled = (
        join_lookup(occurrences, canonical_docs, "id", "inner")
        .select(*_SPAN_COLUMNS)
        .union(_find_passages(units.filter("cell IS NULL")))
    )
    spans = sort_array(collect_set(struct("start", "end", "kept_in")))
    return (
        labeled.filter("row_key.doc_id != kept_in")
        .groupBy("row_key")
        .agg(spans.alias("spans"))
    )


def _with_first_occurrence(units: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add ``kept_in``, the minimum document id for each unit ``id``, and any ``extra_aggs`` over the same group."""
    canonical_docs = units.groupBy("id").agg(
        F.min("row_key.doc_id").alias("kept_in"), *extra_aggs
    )
    return join_lookup(units, canonical_docs, "id", "inner")


def _find_passages(units: DataFrame) -> DataFrame:
    """Return the spans of excerpts and their extensions, each with the first document that contains the whole span.

    This may differ from the first document containing the excerpt, which can share less of a passage than a later one.
    """
    excerpts = units.select("id", "row_key", "start", "end", *_SIDES)
    schema = excerpts.selectExpr(
        "row_key", "start", "end", "row_key.doc_id AS kept_in"
    ).schema

    def extend_matches(df: DataFrame) -> DataFrame:
        return (
            df.repartition("id")
            .sortWithinPartitions("id", "row_key.doc_id")
            .mapInArrow(_extend_excerpts, schema)
        )

    is_hot_key = hot_key_filter(excerpts, "id")
    if is_hot_key is None:
        return materialize_with_shuffle_cleanup(extend_matches(excerpts))
    return materialize_with_shuffle_cleanup(
        extend_matches(excerpts.filter(~is_hot_key))
    ).union(_find_hot_key_passages(excerpts.filter(is_hot_key)))


def _extend_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield left- and right-extended spans for duplicate excerpts. Rows must be sorted by ``id`` and document id."""
    for batch in _rebatch_by_excerpt(batches):
        doc_ids, starts, ends = (
            column.to_numpy()
            for column in (
                batch["row_key"].field("doc_id"),
                batch["start"],
                batch["end"],
            )
        )
        first_rows = _first_occurrence_indices(_factorize(batch["id"]))
        (before, kept_in_before, same_before), (after, kept_in_after, same_after) = (
            _match_shared_context(batch[side], first_rows, doc_ids) for side in _SIDES
        )
        left_spans = [starts + before, ends + after * same_after, kept_in_before]
        right_spans = [starts + before * same_before, ends + after, kept_in_after]
        yield pa.record_batch(
            [batch["row_key"], *left_spans], list(_SPAN_COLUMNS)
        ).filter(kept_in_before != doc_ids)
        yield pa.record_batch(
            [batch["row_key"], *right_spans], list(_SPAN_COLUMNS)
        ).filter((after > 0) & ~same_after)


def _rebatch_by_excerpt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that all occurrences of an excerpt are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        (combined,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        last_group_start = combined["id"].index(combined["id"][-1]).as_py()
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values as integer codes less than ``len(values)``."""
    return values.dictionary_encode().indices.to_numpy()


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's first occurrence."""
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def _match_shared_context(
    contexts: pa.StructArray, first_rows: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Match the context on one side of each excerpt against earlier documents.

    Returns the signed match length, the matching document id, and whether all occurrences have the same context.
    ``first_rows`` holds the row index of each excerpt's first occurrence. Only the first document with a given
    context is compared word by word.
    """
    reach = contexts.field("reach").to_numpy()
    texts = contexts.field("text")
    first_context_rows = _first_occurrence_indices(
        first_rows * len(texts) + _factorize(texts)
    )
    all_same = ~np.isin(first_rows, first_rows[first_context_rows != first_rows])
    is_duplicate = doc_ids[first_context_rows] != doc_ids
    match_lengths = reach * is_duplicate
    kept_in = doc_ids[np.where(match_lengths, first_context_rows, first_rows)]

    rows = np.flatnonzero(~all_same & ~is_duplicate & (reach != 0))
    words = pc.split_pattern(texts.take(rows), " ")
    codes = _factorize(words.values)
    bounds = words.offsets.to_numpy()
    groups = first_rows[rows]
    positions = np.where(reach[rows] > 0, bounds[:-1], bounds[1:] - 1)
    length = 1
    while len(rows):
        groups = rows[_first_occurrence_indices(groups * len(codes) + codes[positions])]
        step = np.sign(reach[rows])
        is_match = doc_ids[groups] != doc_ids[rows]
        match_lengths[rows[is_match]], kept_in[rows[is_match]] = (
            length * step[is_match],
            doc_ids[groups[is_match]],
        )
        is_active = np.isin(groups, groups[is_match]) & (np.abs(reach[rows]) > length)
        rows = rows[is_active]
        groups = groups[is_active]
        positions = (positions + step)[is_active]
        length = length + 1
    return match_lengths, kept_in, all_same


def _find_hot_key_passages(excerpts: DataFrame) -> DataFrame:
    """Skew-tolerant variant of ``_find_passages``, at the cost of one shuffled row per context word compared.

    Context that is identical across all occurrences is added in one step. Otherwise, only the first document with
    each distinct context is compared word by word.
    """
    same_context_aggs = [
        (F.min(xxhash64(side)) == F.max(xxhash64(side))).alias(f"same_{side}")
        for side in _SIDES
    ]
    extended = _with_first_occurrence(excerpts, *same_context_aggs).selectExpr(
        "id AS excerpt",
        "row_key",
        "start + if(same_before, before.reach, 0) AS start",
        "end + if(same_after, after.reach, 0) AS end",
        "kept_in",
        *(f"if(same_{side}, NULL, {side}) AS {side}" for side in _SIDES),
    )
    extended = materialize_with_shuffle_cleanup(extended)

    def match_contexts(df: DataFrame) -> DataFrame:
        key_expr = (
            "binary(concat(reach, ' ', substring_index(string(text), ' ', reach)))"
        )
        return _with_first_occurrence(
            df.drop("kept_in").withColumn(
                "id", expr(f"unhex(md5(excerpt || {key_expr}))")
            )
        )

    contexts = (
        extended.select("*", inline(array(*_SIDES))).drop(*_SIDES).filter("reach != 0")
    )
    full_matches = materialize_with_shuffle_cleanup(match_contexts(contexts))
    partial_reach = expr("explode(sequence(int(sign(reach)), reach))")
    partial_matches = match_contexts(
        full_matches.filter("row_key.doc_id = kept_in").withColumn(
            "reach", partial_reach
        )
    )
    bounds = {
        "start": expr("start + least(reach, 0)"),
        "end": expr("end + greatest(reach, 0)"),
    }
    return extended.select(*_SPAN_COLUMNS).union(
        full_matches.unionByName(partial_matches)
        .withColumns(bounds)
        .select(*_SPAN_COLUMNS)
    )


def _compute_band_keys(
    shingles: np.ndarray, starts: np.ndarray, bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute a MinHash LSH key per paragraph and band from the paragraphs' concatenated shingle hashes."""
    values = (shingles >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(bands * rows_per_band)).astype(np.uint32) | 1
    ).reshape(bands, rows_per_band)
    keys = np.tile(mix64(np.arange(bands))[:, None], len(starts))
    for band, row in np.ndindex(bands, rows_per_band):
        keys[band] = mix64(
            keys[band] + np.minimum.reduceat(values * multipliers[band, row], starts)
        )
    return keys.T


def _winnow(
    hashes: np.ndarray, window_size: int, is_valid_window: np.ndarray
) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each valid sliding window, taking the leftmost on ties."""
    window_mins = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    for _ in range(math.ceil(math.log2(window_size))):
        step = min(covered, window_size - covered)
        window_mins[:-step] = np.minimum(window_mins[:-step], window_mins[step:])
        covered += step
    positions = (window_mins[is_valid_window] & 0xFFFFFFFF).astype(np.int64)
    return positions[np.diff(positions, prepend=-1) > 0]


def _find_paragraphs(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return end offsets and lengths of lines, or runs of shorter lines in a text, with at least ``min_words``."""
    line_ends = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    lengths = np.diff(line_ends, prepend=0)
    is_long = lengths >= min_words
    boundaries = np.unique(
        np.concatenate(
            [words.bounds, line_ends[is_long], (line_ends - lengths)[is_long]]
        )
    )
    ends = boundaries[1:]
    lengths = np.diff(boundaries)
    return ends[lengths >= min_words], lengths[lengths >= min_words]


class _DedupUnits:
    """A block's paragraphs followed by its excerpts, with their keys and inclusive ``first``/``last`` word indices."""

    def __init__(self, rules: DedupRules, block: pa.Table):
        self.block = block
        self.words = split_lowercase_words(block["text"])
        width = rules.similarity.shingle_words
        shingles = self.words.shingles(width)

        ends, lengths = _find_paragraphs(self.words, rules.paragraph_words)
        sizes = lengths - width + 1
        self.bands = _compute_band_keys(
            shingles[runs(ends - lengths, sizes)],
            lengths_to_offsets(sizes)[:-1],
            *rules.banding(),
        )

        self.flank_words = rules.passage_words - rules.excerpt_words
        anchors = _winnow(
            shingles,
            self.flank_words + 1,
            self.words.remaining() >= rules.passage_words,
        )
        # Treat a text that is too short for winnowing as a single excerpt.
        short_docs = np.flatnonzero(
            (self.words.counts > 0) & (self.words.counts < rules.passage_words)
        )
        excerpt_ends = np.concatenate(
            [anchors + rules.excerpt_words, self.words.bounds[short_docs + 1]]
        )
        anchors = np.concatenate([anchors, self.words.bounds[short_docs]])
        cumsum = np.cumsum(shingles)
        excerpt_keys = mix64(
            cumsum[np.maximum(excerpt_ends - width, anchors)]
            - cumsum[anchors]
            + shingles[anchors]
        )

        self.first = np.concatenate([ends - lengths, anchors])
        self.last = np.concatenate([ends, excerpt_ends]) - 1
        self.keys = np.concatenate([self.bands.ravel(), excerpt_keys])

    def report(self, counts: np.ndarray, _: np.ndarray) -> pa.Table:
        """Return the units that have a key collision, with a digest of their words as ``id``.

        ``text``, ``cell``, ``centrality`` and ``bands`` are populated only for paragraphs.
        """
        band_counts = counts[: self.bands.size].reshape(self.bands.shape)
        is_candidate = band_counts.max(axis=1) > 1
        bands = self.bands[is_candidate].astype(np.int64)
        band_counts = band_counts[is_candidate]
        unit_indices = np.flatnonzero(
            np.concatenate([is_candidate, counts[self.bands.size :] > 1])
        )
        paragraph_indices = pa.array(
            np.arange(len(unit_indices)),
            mask=np.arange(len(unit_indices)) >= len(bands),
        )

        words = self.words
        starts = self.first[unit_indices]
        ends = self.last[unit_indices] + 1
        sizes = words.ends - words.starts + 1
        normalized = words.data[runs(words.starts, sizes)]
        offsets = lengths_to_offsets(sizes)
        normalized[offsets[1:] - 1] = ord(" ")
        data = normalized.tobytes()

        def slice_texts(starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
            return [
                data[start:end][:-1]
                for start, end in zip(offsets[starts].tolist(), offsets[ends].tolist())
            ]

        def extract_contexts(inner: np.ndarray, direction: int) -> pa.Array:
            max_reach = direction * self.flank_words * (unit_indices >= len(self.bands))
            outer = np.clip(
                inner + max_reach,
                words.bounds[doc_indices],
                words.bounds[doc_indices + 1],
            )
            texts = pa.array(
                slice_texts(np.minimum(inner, outer), np.maximum(inner, outer)),
                pa.binary(),
            )
            return pa.StructArray.from_arrays(
                [pa.array(outer - inner, pa.int32()), texts], ["reach", "text"]
            )

        texts = slice_texts(starts, ends)
        doc_indices = words.owners[starts]
        kinds = [b"paragraph"] * len(bands) + [b"excerpt"] * (
            len(unit_indices) - len(bands)
        )
        ids = [
            blake2b(text, digest_size=16, person=kind).digest()
            for text, kind in zip(texts, kinds)
        ]
        collisions = pa.ListArray.from_arrays(
            lengths_to_offsets((band_counts > 1).sum(axis=1)), bands[band_counts > 1]
        )
        columns = {
            "row_key": self.block["row_key"].take(doc_indices),
            "start": starts - words.bounds[doc_indices],
            "end": ends - words.bounds[doc_indices],
            "id": pa.array(ids, pa.binary()),
            "text": pa.array(texts[: len(bands)], pa.binary()).take(paragraph_indices),
            "cell": pa.array(
                bands[np.arange(len(bands)), band_counts.argmax(axis=1)]
            ).take(paragraph_indices),
            "centrality": pa.array(np.log(band_counts).mean(axis=1)).take(
                paragraph_indices
            ),
            "bands": collisions.take(paragraph_indices),
            "before": extract_contexts(starts, -1),
            "after": extract_contexts(ends, 1),
        }
        return pa.table(columns)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, merged = batch["text"].to_pylist(), [[] for _ in range(batch.num_rows)]
        rows, spans = (
            batch["spans"].value_parent_indices(),
            batch["spans"].flatten().flatten(),
        )
        for row, start_word, end_word, kept_in in zip(
            *(column.to_numpy().tolist() for column in (rows, *spans))
        ):
            if not merged[row]:
                is_space = WHITESPACE[np.frombuffer(texts[row], np.uint8)]
                word_bounds = np.flatnonzero(
                    np.diff(is_space, prepend=True, append=True)
                )
            start, end = word_bounds.item(2 * start_word), word_bounds.item(
                2 * end_word - 1
            )
            if merged[row] and not texts[row][merged[row][-1]["end"] : start].strip():
                merged[row][-1]["end"] = max(merged[row][-1]["end"], end)
            else:
                merged[row].append({"start": start, "end": end, "kept_in": kept_in})
        for row in np.unique(rows):
            retained_ranges = zip(
                [0, *(span["end"] for span in merged[row])],
                [*(span["start"] for span in merged[row]), None],
            )
            texts[row] = b"".join(
                [texts[row][start:end] for start, end in retained_ranges]
            )
        columns = [
            batch["doc_id"],
            pa.array(texts, pa.binary()),
            pa.array(merged, pa.list_(_SPAN_TYPE)),
        ]
        yield pa.record_batch(columns, batch.schema.names)
