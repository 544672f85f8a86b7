from dataclasses import replace

import pytest

from rosterlake import layers
from rosterlake.plans.build import MODELS, BuildError, build_models
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.maintenance import maintain
from rosterlake.sources.catalog import get_view_name, publish_views, restore_views
from tests.support import landing_rows, load


def test_views_expose_last_successful_build_across_sessions_and_after_restore(
    spark, warehouse
):
    def get_row_counts() -> list[int]:
        session = spark.newSession()
        return [
            session.sql(f"SELECT * FROM {get_view_name('named', spec)}").count()
            for spec in layers.MODEL_TABLES
        ]

    warehouse = warehouse.environment("it's año 1")
    loads = [load("1")]
    build_models(warehouse, landing_rows(spark, *loads), AS_OF)
    assert "named_gold.dim_players" in publish_views(warehouse, "named")
    loads += [load("1", "2025-06-02"), load("2", "2025-06-02", national_id=None)]
    build_models(warehouse, landing_rows(spark, *loads), AS_OF)
    assert get_row_counts() == [3, 2, 2, 2, 1, 1]

    models_with_broken_mart = [
        replace(m, derive=None) if m.spec is layers.CITY_MART else m for m in MODELS
    ]
    with pytest.raises(BuildError):
        build_models(
            warehouse,
            landing_rows(spark, *loads, load("3", "2025-06-03")),
            AS_OF,
            models_with_broken_mart,
        )
    maintain(warehouse, keep_builds=1)
    assert get_row_counts() == [3, 2, 2, 2, 1, 1]

    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP DATABASE named_{layer} CASCADE")
    assert len(restore_views(warehouse)) == 6 and get_row_counts() == [3, 2, 2, 2, 1, 1]


def test_publish_rejects_conflicting_or_invalid_environment_name(spark, warehouse):
    first_env = warehouse.environment("first")
    second_env = warehouse.environment("second")
    for environment in (first_env, second_env):
        build_models(environment, landing_rows(spark, load("1")), AS_OF, MODELS[:1])
    publish_views(first_env, "taken")
    with pytest.raises(ValueError, match="does not belong"):
        publish_views(second_env, "taken")
    with pytest.raises(ValueError, match="named by a letter"):
        publish_views(second_env, "x; y")
