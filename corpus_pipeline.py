"""Pipeline that turns raw documents into packed training sequences using the ``rosterlake.llm`` operators.

``sf_dir`` is a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage except
the last filters rows and preserves all columns. Null text is treated as empty, so one such document is retained and
packed as just its end token. Duplicate rows are deduplicated, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.llm.corpus import read_table, materialize_with_shuffle_cleanup
from rosterlake.llm.decontamination import drop_contaminated
from rosterlake.llm.exact_dedup import drop_exact_duplicates
from rosterlake.llm.jaccard_join import drop_near_duplicates
from rosterlake.llm.queries import toxicity_model, training_sequences
from rosterlake.llm.toxicity import drop_toxic
from rosterlake.sources.scratch import release


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring 0.3 or higher."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.75 on five-word shingles), keeping each cluster's smallest id."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, assigning each chunk its position."""
    return training_sequences(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage for the next stage."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            release(previous_df)
    return docs
