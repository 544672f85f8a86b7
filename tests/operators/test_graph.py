from collections import defaultdict
from random import Random

import pytest

from rosterlake.operators import graph
from tests.support import assert_rows_equal, table


def generate_memberships(chain: int) -> list[tuple[str, str]]:
    """Generate (member, token) pairs: a shuffled chain, a hot token, a sparse random graph and an isolated member."""
    rng = Random(5)
    names = rng.sample([f"c{i}" for i in range(chain)], chain)
    memberships = [
        (name, f"link {i + step}") for i, name in enumerate(names) for step in (0, 1)
    ]
    memberships += [(f"h{i}", "crowd") for i in range(300)] + [(names[-1], "crowd")]
    memberships += [
        (f"r{rng.randrange(80)}", f"t{rng.randrange(90)}") for _ in range(70)
    ]
    return [
        *memberships,
        ("alone", "own"),
        ("é", "accents"),
        ("z", "accents"),
        ("z", "accents"),
    ]


def compute_hop_distances(
    memberships: list[tuple[str, str]], source: str
) -> dict[str, int]:
    members_by_token = defaultdict(set)
    for member, token in memberships:
        members_by_token[token].add(member)
    distances, frontier = {}, {source}
    for hops in range(len(memberships)):
        distances |= dict.fromkeys(frontier, hops)
        frontier = (
            set().union(
                *(group for group in members_by_token.values() if group & frontier)
            )
            - distances.keys()
        )
        if not frontier:
            return distances


@pytest.mark.parametrize("adaptive", [True, False])
def test_components_span_long_chains_and_many_partitions(spark, configure, adaptive):
    configure("spark.sql.adaptive.enabled", adaptive)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    memberships, components = generate_memberships(chain=200), {}
    for member, _ in memberships:
        if member not in components:
            group = compute_hop_distances(memberships, member)
            components |= dict.fromkeys(group, (min(group), len(group)))
    result_df = graph.connected_components(
        graph.build_star_edges(table(spark, "member string, token string", memberships))
    )
    expected = [
        (member, *group) for member, group in components.items() if group[1] > 1
    ]
    assert_rows_equal(result_df.select("node", "component", "size"), expected)


def test_shared_token_produces_fewer_edges_than_members(spark):
    memberships_df = table(
        spark, "member int, token string", [(i, "crowd") for i in range(1000)]
    )
    assert_rows_equal(
        graph.build_star_edges(memberships_df), [(i, 0) for i in range(1, 1000)]
    )


@pytest.mark.parametrize(
    "max_members_per_task",
    [graph.MAX_MEMBERS_PER_TASK, 50],
    ids=["in tasks", "by joins too"],
)
def test_nearest_source_breaks_ties_by_smallest_id(spark, max_members_per_task):
    memberships = generate_memberships(chain=40)
    sources = ["c0", "c3", "h7", "h20", "r1", "r2", "r30", "alone", "unknown"]
    candidates = defaultdict(list)
    for source in sources:
        for member, hops in compute_hop_distances(memberships, source).items():
            candidates[member].append((hops, source))
    sources_df = table(spark, "member string", zip(sources))
    result_df = graph.find_nearest_sources(
        table(spark, "member string, token string", memberships),
        sources_df,
        max_members_per_task,
    )
    assert_rows_equal(
        result_df, [(member, *min(paths)) for member, paths in candidates.items()]
    )


def test_long_chain_recomputes_components_only_when_hop_count_doubles(
    spark, monkeypatch
):
    original_fn = graph.connected_components
    calls = []
    monkeypatch.setattr(
        graph,
        "connected_components",
        lambda edges: calls.append(edges) or original_fn(edges),
    )
    monkeypatch.setattr(graph, "FIRST_HOPS", 1)
    memberships_df = table(
        spark,
        "member int, token int",
        [(i, i + step) for i in range(14) for step in (0, 1)],
    )
    result_df = graph.find_nearest_sources(
        memberships_df, table(spark, "member int", [(0,)]), max_members_per_task=1
    )
    assert_rows_equal(result_df, [(i, i, 0) for i in range(14)])
    assert len(calls) == 4
