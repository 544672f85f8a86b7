"""Exact deduplication that ignores whitespace, using only DataFrame functions.

Duplicates are aggregated in three stages: within each task, within each salt bucket of a digest, and across salts.
Every stage groups by both the full content and its digest, and emits one canonical row and a count. The final task
for a text therefore receives at most ``SALTS`` rows, however many duplicates the corpus contains.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    replace,
    sha2,
    spark_partition_id,
    struct,
)

from rosterlake.llm.corpus import (
    select_by_row_keys,
    row_key,
    materialize_with_shuffle_cleanup,
    text_or_empty,
)
from rosterlake.operators.skew import join_lookup

SALTS = 256

_WHITESPACE = " \t\n\v\f\r"


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def exact_duplicate_groups(
    documents: DataFrame, hash_fn: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest`` for each input row.

    Content is the text with ASCII whitespace removed. Among rows with the same content, the one with the longest
    text in code points is kept, with ties broken by smallest id. Hash collisions do not merge groups.

    Null, empty and blank texts form one group. Null ids rank last in ties. Identical rows each count toward
    ``group_size`` and all get the same result. Texts are never truncated.
    """
    contents_df = _with_content_digest(documents, hash_fn)
    canonical_df = _select_canonical_rows(contents_df)
    groups_df = materialize_with_shuffle_cleanup(canonical_df.drop("content"))
    if groups_df.groupBy("digest").count().filter("count > 1").isEmpty():
        # There are no hash collisions, so the digest alone is a safe join key.
        joined_df = join_lookup(
            materialize_with_shuffle_cleanup(contents_df.drop("content")),
            groups_df,
            "digest",
            "inner",
        )
    else:
        joined_df = contents_df.join(
            materialize_with_shuffle_cleanup(canonical_df), ["digest", "content"]
        )
    return joined_df.selectExpr(
        "rank.row_key.doc_id",
        "best.row_key.doc_id AS keep_id",
        "group_size",
        "rank = best AS kept",
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep exactly one copy of the canonical row of each group in ``exact_duplicate_groups``."""
    return select_by_row_keys(
        documents,
        materialize_with_shuffle_cleanup(
            _select_canonical_rows(_with_content_digest(documents, sha256)).select(
                "best.row_key"
            )
        ),
    )


def _with_content_digest(
    documents: DataFrame, hash_fn: Callable[[Column], Column]
) -> DataFrame:
    content = reduce(
        lambda text, char: replace(text, lit(char)), _WHITESPACE, text_or_empty()
    )
    rank = struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        row_key(),
    )
    contents_df = documents.select(content.alias("content"), rank.alias("rank"))
    return contents_df.withColumn("digest", hash_fn(col("content")))


def _select_canonical_rows(contents_df: DataFrame) -> DataFrame:
    # All rows in a task share a salt, so the partial aggregation before the shuffle leaves one row per content.
    salted_groups = contents_df.withColumn(
        "salt", spark_partition_id() % SALTS
    ).groupBy("digest", "salt", "content")
    partial_agg_df = salted_groups.agg(
        F.min("rank").alias("rank"), count("*").alias("copies")
    )
    return partial_agg_df.groupBy("digest", "content").agg(
        F.min("rank").alias("best"), F.sum("copies").alias("group_size")
    )
