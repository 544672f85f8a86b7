"""Toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Part of the lexicon is learned from the labels to cover the corpus's own languages and slang. A learned lexicon
heavily overfits its training documents, so they are split into folds and each fold's features use a lexicon fitted
on the other folds. Calibration likewise uses out-of-fold tree predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    sqrt,
    xxhash64,
    zeroifnull,
)

from rosterlake.llm.boosting import BoostedTrees, fit_trees
from rosterlake.llm.calibration import Calibration, fit_calibration
from rosterlake.llm.corpus import (
    doc_id,
    normalize_labels,
    valid_utf8_text,
    sample_by_id,
)
from rosterlake.llm.toxic_features import Lexicon, NormalizedWords
from rosterlake.llm.words import chunk_by_bytes
from rosterlake.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3

MAX_TRAINING_DOCUMENTS = 30_000
MAX_LEXICON_TERMS = 50_000

_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. Picklable, with size bounded by ``MAX_LEXICON_TERMS``."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` is toxic."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for row_slice in chunk_by_bytes(texts):
                scores[row_slice] = self.calibration(
                    self.trees.margins(
                        NormalizedWords(texts[row_slice]).features(self.lexicon)
                    )
                )
            return pa.array(scores)

        return arrow_udf(predict_proba, "double")(valid_utf8_text())


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit on the full text of at most ``max_training_documents`` documents in ``labels`` (``doc_id``, ``toxic``).

    Only the sampled labels are broadcast, and features rather than texts are collected for fitting. Texts are
    deduplicated and labelled toxic if any copy is. Null labels are ignored. Every score is 0 if there are no toxic
    examples, and 1 if there are no non-toxic examples.
    """
    with scratch_scope():
        matched_labels = materialize(
            normalize_labels(labels, "toxic").join(
                documents.select(doc_id()), "doc_id", "left_semi"
            )
        )
        sampled_labels = broadcast(
            sample_by_id(matched_labels, matched_labels.count(), max_training_documents)
        )
        labelled = documents.select(doc_id(), "text").join(sampled_labels, "doc_id")
        deduped = labelled.groupBy(valid_utf8_text()).agg(F.max("label").alias("label"))
        sample = materialize(
            deduped.withColumn("lot", xxhash64("text")).withColumn(
                "fold", pmod("lot", _FOLDS)
            )
        )
        lexicon, *fold_lexicons = _fit_lexicons(sample)
        features, targets, folds = _collect_training_data(
            sample, fold_lexicons, max_training_documents
        )
    oof_margins = np.zeros(len(features))
    for fold in range(_FOLDS):
        oof_margins[folds == fold] = fit_trees(
            features[folds != fold], targets[folds != fold]
        ).margins(features[folds == fold])
    return ToxicityModel(
        lexicon,
        fit_trees(features, targets),
        fit_calibration(oof_margins, targets, np.ones(len(features))),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` in [0, 1] for each input row, without a shuffle.

    Scores depend only on the full text, regardless of id (including null ids). Null text is scored as empty.
    """
    return documents.select(doc_id(), model.score().alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose score is below ``threshold``."""
    return documents.filter(model.score() < threshold)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, as an array indexed by ``2 * fold + label``."""
    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in chunk_by_bytes(batch["text"])):
            hashes, text_indices = NormalizedWords(chunk["text"]).terms()
            terms, term_indices = np.unique(hashes, return_inverse=True)
            term_indices, row_indices = np.divmod(
                np.unique_counts(term_indices * len(chunk) + text_indices).values,
                len(chunk),
            )
            buckets = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
            counts = np.bincount(
                term_indices * 2 * _FOLDS + buckets[row_indices],
                minlength=len(terms) * 2 * _FOLDS,
            )
            doc_frequencies = pa.ListArray.from_arrays(
                np.arange(len(terms) + 1) * 2 * _FOLDS, counts.astype(np.int32)
            )
            yield pa.record_batch(
                {"term": terms.view(np.int64), "texts": doc_frequencies}
            )


def _fit_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Return a lexicon fitted on the full sample, followed by one out-of-fold lexicon per fold.

    A term's weight is the Wilson lower bound (z = 2) of the toxic rate among texts containing it, rescaled so that
    the base rate maps to 0. Weights below 0.2 are dropped.
    """
    base_rate = sample.agg((zeroifnull(F.sum("label")) + 1) / (count("*") + 2)).first()[
        0
    ]

    def compute_weight(folds: list[int]) -> Column:
        clean, toxic = (
            sum(F.sum(col("texts")[2 * fold + label]) for fold in folds)
            for label in (0, 1)
        )
        lower_bound = (
            toxic + 2 - 2 * sqrt(toxic * clean / greatest(toxic + clean, lit(1)) + 1)
        ) / (toxic + clean + 4)
        return (lower_bound - base_rate) / (1 - base_rate)

    weights = [
        compute_weight([fold for fold in range(_FOLDS) if fold != held_out])
        for held_out in (None, *range(_FOLDS))
    ]
    by_term = sample.mapInArrow(
        _count_document_frequencies, "term long, texts array<int>"
    ).groupBy("term")
    term_weights = by_term.agg(array(*weights).alias("weights")).withColumn(
        "greatest", array_max("weights")
    )
    top_terms = (
        term_weights.filter("greatest >= 0.2")
        .orderBy(desc("greatest"), "term")
        .limit(MAX_LEXICON_TERMS)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy().view(np.uint64)
    weight_matrix = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(weights))[np.argsort(terms)]
    )
    return [
        Lexicon(np.sort(terms), np.where(column >= 0.2, column, 0))
        for column in weight_matrix.T
    ]


def _collect_training_data(
    sample: DataFrame, lexicons: list[Lexicon], limit: int
) -> tuple[np.ndarray, ...]:
    """Collect the sample's features, labels and folds to the driver, in an order independent of partitioning."""
    n_features = NormalizedWords(pa.array([""])).features(lexicons[0]).shape[1]

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                for chunk in (
                    fold_batch[row_slice]
                    for row_slice in chunk_by_bytes(fold_batch["text"])
                ):
                    values = NormalizedWords(chunk["text"]).features(lexicon).ravel()
                    features = pa.ListArray.from_arrays(
                        np.arange(len(chunk) + 1) * n_features, values
                    )
                    yield chunk.select(["lot", "fold", "label"]).append_column(
                        "features", features
                    )

    examples = sample.mapInArrow(
        extract_features, "lot long, fold long, label int, features array<double>"
    )
    table = examples.orderBy("lot").limit(limit).toArrow()
    feature_matrix = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return feature_matrix, table["label"].to_numpy(), table["fold"].to_numpy()
