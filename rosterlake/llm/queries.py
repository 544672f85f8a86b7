"""Queries that run the operators with production settings on a directory of ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rosterlake.llm import toxicity
from rosterlake.llm.corpus import read_table
from rosterlake.llm.decontamination import flag_contaminated
from rosterlake.llm.exact_dedup import exact_duplicate_groups
from rosterlake.llm.jaccard_join import near_duplicate_groups
from rosterlake.llm.packing import pack_sequences
from rosterlake.llm.paragraph_dedup import remove_repeated_paragraphs
from rosterlake.llm.quality import fit_quality, score_quality
from rosterlake.llm.token_counts import count_tokens
from rosterlake.llm.token_store import read_token_store, write_token_store
from rosterlake.llm.tokenizer import default_tokenizer
from rosterlake.sources.scratch import create_scratch_folder

END_ID = 0
TOKEN_LIMIT = 512


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _build_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A third of the labels are ``held_out`` for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(score_quality(documents, model), held_out, 0.5)


def toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on ``documents``, holding out a quarter of the labels."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~in_fold(2, 4)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter of the labels are ``held_out`` for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(documents, toxicity_model(documents, data_dir))
    return _build_predictions(scores, in_fold(2, 4), toxicity.THRESHOLD)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    return exact_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.75 over five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the paragraphs and passages that appear in an earlier document."""
    return remove_repeated_paragraphs(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document matches at least 11 of 13 consecutive tokens of a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those that are ``over_limit``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def stored_token_ids(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write all documents to a token store (a scratch folder by default), read them back and return checksums."""
    store = store or create_scratch_folder(spark).path
    write_token_store(
        read_table(spark, data_dir, "documents"), store, default_tokenizer(), END_ID
    )
    return read_token_store(spark, store).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents, each with an end token, into sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        count_tokens(documents, default_tokenizer()).selectExpr(
            "doc_id", "n_tokens + 1 AS n_tokens"
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return training_sequences(read_table(spark, data_dir, "documents"))
