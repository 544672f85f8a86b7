"""Check that joins relying on adaptive query execution (AQE) for hot keys qualify for skew join optimization."""

import pytest

from rosterlake.operators.merge import null_safe_semi_join
from rosterlake.sources.scratch import materialize
from rosterlake.sources.tables import TableSpec
from tests.support import get_physical_plan


@pytest.fixture
def rows(spark, configure):
    """Return a DataFrame with a hot key, lowering the session thresholds so that AQE treats it as skewed."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    loaded_at_expr = (
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, id) AS _loaded_at"
    )
    return materialize(
        spark.range(0, 20_000, 1, 8).selectExpr(
            "string(if(id % 20 = 0, id, 1)) AS id", loaded_at_expr
        )
    )


def has_skew_join(df) -> bool:
    df.collect()
    return "skew=true" in get_physical_plan(df)


def test_read_after_upsert_uses_skew_join(warehouse, rows):
    target_table = warehouse.table(
        TableSpec("silver", "things", rows.schema, key=("id",))
    ).seed(rows)
    target_table.upsert(rows.filter("id LIKE '%00'"))
    assert has_skew_join(target_table.read())


def test_null_safe_semi_join_uses_skew_join(rows):
    assert has_skew_join(null_safe_semi_join(rows, rows.filter("id LIKE '1%'"), "id"))
