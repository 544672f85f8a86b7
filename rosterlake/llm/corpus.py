"""Shared DataFrame helpers for row keys, sampling and materializing large intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from rosterlake.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to long, regardless of its stored integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced by U+FFFD, so it can be decoded safely."""
    return make_valid_utf8(text_or_empty()).alias("text")


def row_key() -> Column:
    """Build a composite key from the id and text hash, to distinguish rows with null or duplicate ids."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def select_by_row_keys(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``documents``, with all its columns, for each ``row_key`` in ``keys_df``."""
    matched_df = documents.select(row_key(), struct("*").alias("row")).join(
        keys_df, "row_key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        matched_df.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def normalize_labels(labels_df: DataFrame, name: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``. Nulls are dropped and conflicting labels resolve to 1."""
    binary_labels_df = labels_df.select(
        doc_id(), (col(name).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return binary_labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_by_id(df: DataFrame, total_rows: int, sample_size: int) -> DataFrame:
    """Return a deterministic sample of at most ``sample_size`` out of ``total_rows`` rows for model training.

    Rows are prefiltered on the id hash, so only about ``sample_size`` of them reach the final task.
    """
    id_hash = pmod(xxhash64("doc_id"), 2**40)
    return (
        df.filter(id_hash < 2**40 * 1.1 * sample_size / max(total_rows, 1))
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a step that shuffles text, deleting its shuffle files as soon as the table is written.

    Spark would otherwise keep them until a later garbage collection. An explicit session setting is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_SETTING)
