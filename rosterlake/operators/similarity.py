"""Exact similarity self-join for strings within edit distance 2, without comparing all pairs in a block.

Two edits affect at most two segments of a string, so similar strings match on the remaining segments (the pigeonhole
filter from Li et al., "Pass-Join", 2011). Those segments form a signature, and only strings that share a signature
are compared. Strings with a very frequent signature are joined again using finer segments, which produce more
selective signatures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    substring,
    xxhash64,
)

from rosterlake.operators.skew import join_lookup, get_shuffle_partitions
from rosterlake.sources.scratch import materialize

MAX_EDITS = 2

# The first pass compares strings that match on half their segments. Signatures over the size limit are refined.
FIRST_SEGMENTS = 4
MAX_TEXTS_PER_SIGNATURE = 100

# Rows with the same text are salted by key hash and paired in tiles of about this many rows per side.
_TILE_SIDE = 500

# Possible length differences of the two edited segments, relative to a matching string of equal or shorter length.
_LENGTH_DELTAS = ((0, 0), (1, 0), (1, 1), (0, 1), (1, -1), (-1, 1))


def _generate_signatures(
    texts: DataFrame,
    block_cols: Sequence[str],
    num_segments: int,
    deltas: Sequence[tuple[int, int]],
) -> DataFrame:
    """Generate a signature per text and edit pattern by hashing the match's length and the unedited segments."""
    text = col("_text")
    first = col("first")
    second = col("second")
    total_delta = col("grown_first") + col("grown_second")
    match_length = col("_length") - total_delta

    def extract_segments(start: Column, end: Column, offset: Column) -> Column:
        start_pos, end_pos = (
            (match_length * boundary / num_segments).cast("int")
            for boundary in (start, end)
        )
        return substring(text, start_pos + offset + 1, end_pos - start_pos)

    unedited = [
        extract_segments(lit(0), first, lit(0)),
        extract_segments(first + 1, second, col("grown_first")),
        extract_segments(second + 1, lit(num_segments), total_delta),
    ]
    deltas_sql = ", ".join(map(str, deltas))
    edit_patterns = (
        texts.withColumn("_length", length(text))
        .selectExpr("*", f"explode(sequence(1, {num_segments - 1})) AS second")
        .selectExpr("*", "explode(sequence(0, second - 1)) AS first")
        .selectExpr("*", f"inline(array({deltas_sql})) AS (grown_first, grown_second)")
        # For adjacent segments, only the sum of the length deltas matters.
        .filter("second > first + 1 OR grown_second BETWEEN 0 AND grown_first")
    )
    return edit_patterns.select(
        *block_cols,
        text,
        xxhash64(*block_cols, match_length, first, second, *unedited).alias(
            "_remainder"
        ),
    )


def find_similar_texts(
    texts: DataFrame,
    block_cols: Sequence[str],
    max_per_signature: int,
    num_segments: int = FIRST_SEGMENTS,
) -> DataFrame:
    """Find the pairs ``_text_a < _text_b`` within two edits in each block. The result may contain duplicates.

    ``texts`` must be distinct on ``block_cols`` and ``_text``. Refinement stops at single-character segments, where
    texts that still share a signature are true matches.
    """
    shorter_side = _generate_signatures(
        texts, block_cols, num_segments, _LENGTH_DELTAS[:1]
    )
    longer_side = _generate_signatures(texts, block_cols, num_segments, _LENGTH_DELTAS)
    refinable_df = longer_side.filter(length("_text") > num_segments)
    hot_signatures = materialize(
        refinable_df.groupBy("_remainder")
        .count()
        .filter(col("count") > max_per_signature)
    )
    is_last_pass = hot_signatures.isEmpty()

    def exclude_hot_signatures(signatures: DataFrame) -> DataFrame:
        return (
            signatures
            if is_last_pass
            else signatures.join(hot_signatures, "_remainder", "left_anti")
        )

    pairs = (
        exclude_hot_signatures(shorter_side)
        .join(
            exclude_hot_signatures(longer_side).withColumnRenamed("_text", "_other"),
            ["_remainder", *block_cols],
        )
        .filter("_text != _other")
        .select(
            *block_cols,
            least("_text", "_other").alias("_text_a"),
            greatest("_text", "_other").alias("_text_b"),
            levenshtein("_text", "_other", MAX_EDITS).alias("edit_distance"),
        )
        .filter("edit_distance > 0")
    )
    if is_last_pass:
        return pairs
    hot_texts = materialize(
        longer_side.join(hot_signatures, "_remainder", "left_semi")
        .drop("_remainder")
        .distinct()
    )
    return pairs.union(
        find_similar_texts(hot_texts, block_cols, max_per_signature, 2 * num_segments)
    )


def find_similar_pairs(
    df: DataFrame,
    key: str,
    text_col: str,
    block_cols: Sequence[str],
    max_per_signature: int = MAX_TEXTS_PER_SIGNATURE,
    with_equal: bool = True,
) -> DataFrame:
    """Find all unique pairs of rows in the same block whose texts are at most two edits apart.

    Returns ``key_a < key_b``, the blocking columns and ``edit_distance``, measured in code points. Texts are
    deduplicated before the join, then expanded to row pairs in tiles distributed across all tasks. If
    ``with_equal`` is false, rows with identical text are not paired.
    """
    records = df.select(
        *block_cols, col(text_col).alias("_text"), col(key).alias("_key")
    ).dropna()
    records = materialize(records.withColumn("_name", xxhash64(*block_cols, "_text")))
    text_counts = materialize(records.groupBy(*block_cols, "_text", "_name").count())
    frequent_texts = (
        text_counts.filter(col("count") > _TILE_SIDE)
        .groupBy("_name")
        .agg(F.max("count").alias("_holders"))
    )
    salt = pmod(xxhash64("_key"), ceil(coalesce("_holders", lit(1)) / _TILE_SIDE))
    salted_groups = join_lookup(records, frequent_texts, "_name", "left").groupBy(
        *block_cols, "_text", salt.alias("_part")
    )
    key_buckets = materialize(salted_groups.agg(collect_list("_key").alias("_keys")))
    exact_matches = text_counts.filter("count > 1").select(
        *block_cols, "_text", "_text", lit(0)
    )
    tiles = find_similar_texts(
        text_counts.select(*block_cols, "_text"), block_cols, max_per_signature
    ).distinct()
    if with_equal:
        tiles = tiles.union(exact_matches)
    for side in "ab":
        side_buckets = key_buckets.selectExpr(
            *block_cols, f"_text AS _text_{side}", f"_keys AS _keys_{side}"
        )
        tiles = tiles.join(side_buckets, [*block_cols, f"_text_{side}"])
    return (
        tiles.repartition(
            get_shuffle_partitions(df), array_min("_keys_a"), array_min("_keys_b")
        )
        .selectExpr(*block_cols, "edit_distance", "_keys_b", "explode(_keys_a) AS a")
        .withColumn("b", explode("_keys_b"))
        .filter("edit_distance > 0 OR a < b")
        .selectExpr(
            "least(a, b) AS key_a",
            "greatest(a, b) AS key_b",
            *block_cols,
            "edit_distance",
        )
    )
