import pytest

from rosterlake.learning import segments
from tests.support import assert_rows_equal, table

FEATURE_SCHEMA = "edad_al_registro int, dias_como_jugador int"


def test_assigns_new_players_to_stored_centroids(spark, warehouse):
    cluster_origins = [(20, 100), (20, 1500), (60, 100)]
    players_df = table(
        spark,
        FEATURE_SCHEMA,
        [(age + n % 3, days + n) for age, days in cluster_origins for n in range(30)],
    )
    centroids_df = warehouse.table(segments.SEGMENT_CENTROIDS).replace(
        segments.fit_centroids(players_df, 3, seed=0)
    )
    new_players_df = table(spark, FEATURE_SCHEMA, [(25, 300), (19, 1200), (55, 400)])
    assert_rows_equal(
        segments.assign_segments(new_players_df, centroids_df),
        [(25, 300, 0), (19, 1200, 1), (55, 400, 2)],
    )


@pytest.mark.parametrize(
    "points", [[(30, 5)], [(30, 5), (30, 900)]], ids=["one point", "one age"]
)
def test_assigns_one_segment_per_point_when_fewer_points_than_segments(spark, points):
    players_df = table(spark, FEATURE_SCHEMA, points * 3)
    assigned_df = segments.assign_segments(
        players_df, segments.fit_centroids(players_df, segments.SEGMENTS, seed=0)
    )
    assert_rows_equal(
        assigned_df.distinct(),
        [(*point, segment) for segment, point in enumerate(points)],
    )
