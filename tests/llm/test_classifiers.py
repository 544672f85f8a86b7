"""Test the quality and toxicity classifiers. All insults and low-quality texts are synthetic."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rosterlake.llm import quality, queries
from rosterlake.llm.boosting import fit_trees
from rosterlake.llm.calibration import fit_calibration
from rosterlake.llm.corpus import read_table
from rosterlake.llm.quality import sample_fourier_features, fit_quality, score_quality
from rosterlake.llm.text_statistics import text_statistics
from rosterlake.llm.toxic_features import Lexicon, NormalizedWords
from rosterlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, RandomTextGenerator, make_documents_df
from tests.support import assert_rows_equal, table

CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]


def make_labels_df(spark, labels):
    return table(
        spark,
        "doc_id long, quality int, toxic int",
        [(id, label, label) for id, label in labels],
    )


def test_calibration_matches_isotonic_regression():
    rng = np.random.default_rng(17)
    scores = np.sort(rng.random(60))
    labels = (rng.random(60) < scores).astype(float)
    expected = [
        max(
            min(labels[low : high + 1].mean() for high in range(n, 60))
            for low in range(n + 1)
        )
        for n in range(60)
    ]
    assert fit_calibration(scores, labels, np.ones(60))(scores) == pytest.approx(
        expected
    )
    assert fit_calibration(np.zeros(4), np.array([0, 1, 0, 0]), np.ones(4))(
        np.array([-9, 9])
    ).tolist() == [0.25, 0.25]


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(18).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    assert (
        (fit_trees(features[:2000], labels[:2000]).margins(features[2000:]) > 0)
        == labels[2000:]
    ).mean() > 0.94


def test_trees_do_not_overfit_small_training_set():
    features = np.random.default_rng(29).random((2060, 20))
    labels = (features[:, 0] > 0.7).astype(int)
    margins = fit_trees(features[:60], labels[:60]).margins(features[60:])
    assert (
        margins[features[60:, 0] < 0.6].max()
        < 0
        < margins[features[60:, 0] > 0.8].min()
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(19).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = sample_fourier_features(np.zeros(3), bandwidths, 8000)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_obfuscated_words_normalize_to_plain_words():
    obfuscated = NormalizedWords(pa.array(["«1D10T», $cum… stuuupid! ÉTÉ 2013"]))
    plain = NormalizedWords(pa.array(["idiot scum stupid été"]))
    assert obfuscated.words.hashes.tolist() == plain.words.hashes.tolist()


def test_features_are_independent_of_other_rows_in_batch():
    texts = [
        "you",
        "idiot a",
        "a a",
        *EDGE_CASE_TEXTS[1:],
        "so",
        "so",
        "1",
        "diot",
        RandomTextGenerator(20).sentences(9),
    ]
    lexicon = Lexicon(
        np.sort(NormalizedWords(pa.array(["idiot so"])).words.hashes),
        np.array([0.6, 0.9]),
    )
    for extract_features in (
        text_statistics,
        lambda batch: NormalizedWords(batch).features(lexicon),
    ):
        per_row_features = np.concatenate(
            [extract_features(pa.array([text])) for text in texts]
        )
        assert (
            np.isfinite(per_row_features).all()
            and (extract_features(pa.array(texts)) == per_row_features).all()
        )


@pytest.mark.parametrize(
    "max_broadcast_labels",
    [quality.MAX_BROADCAST_LABELS, 0],
    ids=["broadcast", "shuffled"],
)
def test_aggregated_normal_equations_match_full_ridge_solution(
    spark, monkeypatch, max_broadcast_labels
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LABELS", max_broadcast_labels)
    text_gen = RandomTextGenerator(21)
    labels = np.arange(120) % 2
    texts = [
        (
            text_gen.sentences(8)
            if is_high_quality
            else text_gen.sentences(8).replace(" ", " | ")
        )
        for is_high_quality in labels
    ]
    model = fit_quality(
        make_documents_df(spark, enumerate(texts)),
        make_labels_df(spark, enumerate(labels.tolist())),
        frequencies=16,
    )
    features = model.features(text_statistics(pa.array(texts)))
    assert features.T @ (labels - features @ model.weights) == pytest.approx(
        0.03 * model.weights, abs=1e-8
    )


def test_toxicity_model_learns_new_terms_and_flags_only_targeted_insults(spark):
    text_gen = RandomTextGenerator(22)
    phrases = [
        ("you are an idiot", 1),
        ("grulnax", 1),
        ("the village idiot", 0),
        ("thank you", 0),
        ("", 0),
    ]
    texts = [
        f"{text_gen.sentences(4)} {phrases[id % 5][0]} {text_gen.sentences(4)}"
        for id in range(600)
    ]
    labels_df = make_labels_df(spark, [(id, phrases[id % 5][1]) for id in range(500)])
    model = fit_toxicity(
        make_documents_df(spark, enumerate(texts)),
        labels_df,
        max_training_documents=400,
    )
    obfuscated_rows = [
        (id, texts[id].replace("idiot", "1d10t").replace("grulnax", "grrruln@x"))
        for id in range(500, 600)
    ]
    holdout_df = make_documents_df(spark, obfuscated_rows)
    filtered_df = drop_toxic(holdout_df, pickle.loads(pickle.dumps(model)))
    assert filtered_df.dtypes == holdout_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id"), [(id,) for id in range(500, 600) if id % 5 > 1]
    )


@pytest.mark.parametrize(
    ("rude", "harmless"), [("zwyq", "zwyx"), ("zwyqxhjv", "zwyqxhjc")]
)
def test_toxicity_model_generalizes_to_unseen_forms_of_short_and_long_stems(
    spark, rude, harmless
):
    text_gen = RandomTextGenerator(30)
    stems = [harmless if id % 4 else rude for id in range(200)]
    rows = list(
        enumerate(f"{text_gen.text(20)} {stem}{text_gen.text(20)}" for stem in stems)
    )
    model = fit_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(id, int(id % 4 == 0)) for id in range(120)]),
    )
    filtered_df = drop_toxic(make_documents_df(spark, rows[120:]), model)
    assert_rows_equal(
        filtered_df.select("doc_id"), [(id,) for id in range(120, 200) if id % 4]
    )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_edge_case_inputs_yield_probabilities_that_depend_only_on_text(
    spark, fit, score
):
    text_gen = RandomTextGenerator(23)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (9, "twice"),
        (9, "twice"),
        (10, text_gen.sentences(40_000)),
    ]
    rows += [
        (id, text_gen.sentences(3) + " YOU SCUM!!" * (id % 2)) for id in range(20, 80)
    ]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (9, 0), (9, 1), (999, 1)]
    labels_df = make_labels_df(
        spark, edge_case_labels + [(id, id % 2) for id in range(10, 80)]
    )
    docs_df = make_documents_df(spark, rows)
    scores = score(docs_df, fit(docs_df, labels_df)).collect()
    assert_rows_equal([row[:1] for row in scores], [row[:1] for row in rows])
    assert all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[0] == dict(scores)[1] and dict(scores)[None] == dict(scores)[9]


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_are_constant_without_both_classes(spark, fit, score):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    empty_df = make_documents_df(spark, [])
    untrained_model = fit(empty_df, make_labels_df(spark, []))
    assert score(empty_df, untrained_model).isEmpty()
    assert_rows_equal(score(docs_df, untrained_model), [(1, 0.0), (2, 0.0)])
    assert_rows_equal(
        score(docs_df, fit(docs_df, make_labels_df(spark, [(1, 1)]))),
        [(1, 1.0), (2, 1.0)],
    )


@pytest.mark.parametrize(
    ("query", "name", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_holdout_f1_meets_threshold_on_sample_data(
    spark, sample_data, query, name, least_f1
):
    data_dir = f"{sample_data}/sf0.1"
    holdout_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    predicted, actual = np.array(holdout_df.select("predicted", name).collect()).T
    for label in (0, 1):
        predicted_mask = predicted == label
        actual_mask = actual == label
        assert (
            2
            * (predicted_mask & actual_mask).sum()
            / (predicted_mask.sum() + actual_mask.sum())
            >= least_f1
        )


@pytest.mark.parametrize(
    ("query", "held_out"),
    [(queries.quality_scores, (1, 3)), (queries.toxicity_scores, (2, 4))],
)
def test_holdout_labels_do_not_leak(spark, sample_data, tmp_path, query, held_out):
    data_dir = f"{sample_data}/sf0.001"
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels = {
        name: col(name).bitwiseXOR(queries.in_fold(*held_out).cast("int"))
        for name in ("quality", "toxic")
    }
    read_table(spark, data_dir, "labels").withColumns(flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows_equal(query(spark, str(tmp_path)), query(spark, data_dir))
