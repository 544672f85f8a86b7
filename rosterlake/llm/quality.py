"""Quality classifier: Gaussian-kernel ridge regression over text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a fixed-size linear model. Each partition
computes partial sums of the normal equations, so every labelled document is used and only one small matrix is
collected. Calibration is fitted on exact leave-one-out scores, which have a closed form for ridge regression.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    stddev_pop,
    zeroifnull,
)

from rosterlake.llm.calibration import Calibration, fit_calibration
from rosterlake.llm.corpus import doc_id, normalize_labels, text_or_empty
from rosterlake.llm.text_statistics import text_statistics
from rosterlake.llm.words import chunk_by_bytes
from rosterlake.sources.scratch import materialize, scratch_scope

# Broadcast up to this many labels so statistics are computed only for labelled texts. Larger sets use a shuffle join.
MAX_BROADCAST_LABELS = 1_000_000

# Bin width for calibrating raw scores, which are clipped to [-1, 2].
_SCORE_STEP = 0.001

_ROWS_PER_CHUNK = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel, plus a trailing intercept column."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        scale = self.frequencies.shape[1] ** -0.5
        return np.column_stack(
            [np.cos(angles) * scale, np.sin(angles) * scale, np.ones(len(angles))]
        )


def sample_fourier_features(
    centre: np.ndarray, bandwidths: np.ndarray, frequencies: int
) -> FourierFeatures:
    """Sample features for the kernel exp(-d^2/2), where d is the distance after scaling statistics by bandwidth."""
    samples = np.random.default_rng(0).standard_normal((len(centre), frequencies))
    return FourierFeatures(centre, samples / bandwidths[:, None])


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality model. Picklable and fixed in size."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` is high quality."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = [
                features @ self.weights
                for features, _ in _iter_feature_chunks(
                    self.features, _compute_statistics(texts)
                )
            ]
            return pa.array(self.calibration(np.concatenate([[], *scores])))

        return arrow_udf(predict_proba, "double")(text_or_empty())


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    frequencies: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.03,
) -> QualityModel:
    """Fit a quality model on the full text of every document in ``labels`` (``doc_id``, ``quality``).

    ``bandwidth`` is in standard deviations of the statistics. Null labels are ignored, and duplicate documents count
    once per occurrence. Every score is 0 if there are no positive examples, and 1 if there are no negative examples.
    """
    with scratch_scope():
        examples = materialize(
            _build_examples(documents, materialize(normalize_labels(labels, "quality")))
        )
        columns = [
            col("statistics")[i]
            for i in range(_compute_statistics(pa.array([""])).shape[1])
        ]
        moments = [
            array(*(zeroifnull(agg_fn(column)) for column in columns))
            for agg_fn in (avg, stddev_pop)
        ]
        mean, stddev = map(np.array, examples.agg(*moments).first())
        feature_map = sample_fourier_features(
            mean, bandwidth * np.maximum(stddev, 0.01), frequencies
        )

        gram, rhs = _compute_normal_equations(examples, feature_map)
        # Avoid linalg.inv: in some OpenBLAS builds its LU step hangs after a fork, and this process has forked.
        gram_inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
        weights = gram_inverse @ rhs
        return QualityModel(
            feature_map,
            weights,
            _calibrate_scores(examples, feature_map, weights, gram_inverse),
        )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` in [0, 1] for each input row, without a shuffle.

    Scores depend only on the full text, regardless of id (including null ids). Null text is scored as empty.
    """
    return documents.select(doc_id(), F.round(model.score(), 9).alias("score"))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [text_statistics(texts[row_slice]) for row_slice in chunk_by_bytes(texts)]
    )


def _build_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        matrix = _compute_statistics(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    texts = documents.select(doc_id(), text_or_empty())
    statistics_col = statistics_udf("text").alias("statistics")
    if labels.count() <= MAX_BROADCAST_LABELS:
        return texts.join(broadcast(labels), "doc_id").select("label", statistics_col)
    return (
        texts.select("doc_id", statistics_col)
        .join(labels, "doc_id")
        .select("label", "statistics")
    )


def _iter_feature_chunks(
    feature_map: FourierFeatures, statistics: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    for start in range(0, len(statistics), _ROWS_PER_CHUNK):
        row_slice = slice(start, start + _ROWS_PER_CHUNK)
        yield feature_map(statistics[row_slice]), row_slice


def _iter_labelled_chunks(
    feature_map: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for features, row_slice in _iter_feature_chunks(
            feature_map,
            batch["statistics"].flatten().to_numpy().reshape(len(batch), -1),
        ):
            yield features, batch["label"].to_numpy()[row_slice]


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z^T Z and Z^T y for features Z and labels y, summing per partition and then per cell in a shuffle."""
    width = 2 * feature_map.frequencies.shape[1] + 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for augmented in map(
            np.column_stack, _iter_labelled_chunks(feature_map, batches)
        ):
            products += augmented.T @ augmented
        cells = np.flatnonzero(np.triu(products))
        yield pa.record_batch({"cell": cells, "value": products.ravel()[cells]})

    sums = (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    products = np.zeros((width, width))
    products.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    products += np.triu(products, 1).T
    return products[:-1, :-1], products[:-1, -1]


def _calibrate_scores(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> Calibration:
    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, labels in _iter_labelled_chunks(feature_map, batches):
            leverage = (features @ gram_inverse * features).sum(axis=1)
            scores = np.clip(
                (features @ weights - leverage * labels) / (1 - leverage), -1, 2
            )
            yield pa.record_batch(
                {
                    "step": np.rint(scores / _SCORE_STEP).astype(np.int64),
                    "label": labels,
                }
            )

    by_bin = examples.mapInArrow(score_leave_one_out, "step long, label int").groupBy(
        "step"
    )
    bins, positives, totals = (
        column.to_numpy()
        for column in by_bin.agg(F.sum("label"), count("*")).toArrow().columns
    )
    return fit_calibration(bins * _SCORE_STEP, positives, totals)
