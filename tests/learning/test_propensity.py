import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from rosterlake import layers
from rosterlake.learning import propensity
from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF
from rosterlake.sources.tables import TableSpec
from tests.support import landing_rows, load


def collect_scores(warehouse, records) -> dict[str, float]:
    staging_df = models.build_current_players(landing_rows(warehouse.spark, *records))
    label = col("verified")
    scored_df = propensity.train_and_score(
        warehouse, "trial", staging_df, label, AS_OF, propensity.HOLDOUT_START
    )
    return dict(scored_df.select("player_id", "score").collect())


@pytest.mark.parametrize(
    ("job", "name", "least_area"),
    [
        (propensity.predict_verification, "verification", 0.70),
        (propensity.predict_sanction_risk, "sanction_risk", 0.67),
    ],
)
def test_holdout_auc_meets_threshold_and_matches_report(
    warehouse, sample_data, job, name, least_area
):
    holdout_rows = (
        job(warehouse.spark, f"{sample_data}/sf0.1", root=warehouse.root.path)
        .filter("held_out")
        .collect()
    )
    positive_scores, negative_scores = (
        np.array([row.score for row in holdout_rows if row.label is label])
        for label in (True, False)
    )
    auc = (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2
    assert auc >= least_area

    report = (
        warehouse.table(TableSpec(layers.LEARNED, f"{name}_quality"))
        .read()
        .filter("held_out")
        .first()
    )
    assert report.players == len(
        holdout_rows
    ) and report.area_under_roc == pytest.approx(auc, abs=0.002)
    assert PipelineModel.load(report.model_path).stages


def test_holdout_labels_do_not_leak_and_unseen_categories_are_scored(warehouse):
    training_records = [
        load(str(n), source_tag=f"tag {n % 2}", verified=str(n % 2 == 0 or n % 7 == 0))
        for n in range(200)
    ]

    def score_with_holdout_label(verified: str) -> dict[str, float]:
        tags = ("tag 0", "tag 1", "unseen")
        holdout_records = [
            load(tag, source_tag=tag, created_date="2025-05-01", verified=verified)
            for tag in tags
        ]
        return collect_scores(warehouse, training_records + holdout_records)

    scores = score_with_holdout_label("yes")
    assert scores["tag 0"] > scores["unseen"] > scores["tag 1"]
    assert score_with_holdout_label("no") == pytest.approx(scores, abs=1e-9)


@pytest.mark.parametrize(
    ("training", "score"), [([], 0.5), (["yes"], 1.0), (["no", "no"], 0.0)]
)
def test_scores_fall_back_to_base_rate_without_both_classes(warehouse, training, score):
    records = [load(str(i), verified=verified) for i, verified in enumerate(training)]
    assert set(
        collect_scores(
            warehouse, [*records, load("new", created_date="2025-06-01")]
        ).values()
    ) == {score}
