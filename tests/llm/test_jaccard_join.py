from collections import Counter
from itertools import chain, product

import numpy as np
import pytest

from rosterlake.llm import census, linking, queries
from rosterlake.llm.jaccard_join import (
    allocate_segment_units,
    drop_near_duplicates,
    near_duplicate_groups,
)
from rosterlake.llm.linking import Similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    find_links_brute_force,
    find_connected_components,
    make_documents_df,
    get_shingles,
    run_reference_sql,
)
from tests.support import assert_rows_equal, table


def generate_edge_case_corpus() -> list[str | None]:
    """Generate a shuffled corpus of edge cases for near-duplicate detection.

    Includes pairs near the similarity threshold at sizes around each size band boundary, a chain of overlapping
    texts, a large near-duplicate cluster, and texts with shared boilerplate.
    """
    text_gen = RandomTextGenerator(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "É",
        "é",
        "a b",
        "a  B",
        "a b a b a b a",
        "b a b a b a",
    ]
    for size in (1, 2, 3, 4, 5, 8, 15, 16, 20, 21, 63, 64, 84, 85, 256, 340, 1100):
        words = text_gen.words(size + 4)
        texts += [
            " ".join(words[: num_shingles + 4])
            for num_shingles in {size, -(-3 * size // 4)}
        ]
        words = text_gen.words(size + 4)
        texts += [
            " ".join(words[: num_shingles + 4])
            for num_shingles in {size, -(-3 * size // 4) - 1}
        ]
        for offset in (size // 7, size // 7 + 1):
            words = text_gen.words(size + 4 + offset)
            texts += [" ".join(words[: size + 4]), " ".join(words[offset:])]
    chain_words = text_gen.words(260)
    base_text = text_gen.text(90)
    boilerplate = text_gen.text(14)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 200, 7)]
    texts += [text_gen.edited(base_text, text_gen.randrange(6)) for _ in range(120)]
    texts += [
        f"{boilerplate}\n{text_gen.text(text_gen.randrange(8))}" for _ in range(60)
    ]
    return text_gen.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("similarity", "tile_texts"),
    [(Similarity(), 512), (Similarity(), 10), (Similarity(2, 40), 16)],
    ids=str,
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, similarity, tile_texts
):
    monkeypatch.setattr(linking, "TILE_TEXTS", tile_texts)
    monkeypatch.setattr(census, "BATCH_BYTES", 30_000)
    monkeypatch.setattr(census, "KEYS_PER_SHARD", 9_000)
    texts = generate_edge_case_corpus()
    shingle_sets = {
        id: get_shingles(text, similarity.shingle_words)
        for id, text in enumerate(texts)
    }
    links = find_links_brute_force(shingle_sets, similarity.percent)
    components = find_connected_components(shingle_sets, links)
    degrees = Counter(chain(*links))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), similarity, count_links=True
    )
    assert_rows_equal(
        groups_df,
        [
            (id, len(shingle_sets[id]), components[id], degrees[id])
            for id in shingle_sets
        ],
    )


def test_multi_hop_signature_counting_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(census, "BATCH_BYTES", 10_000)
    monkeypatch.setattr(census, "KEYS_PER_SHARD", 2_000)
    monkeypatch.setattr(census, "MAX_FAN_OUT", 8)
    texts = generate_edge_case_corpus()
    shingle_sets = {id: get_shingles(text) for id, text in enumerate(texts)}
    groups_df = near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        find_connected_components(
            shingle_sets, find_links_brute_force(shingle_sets)
        ).items(),
    )


@pytest.mark.parametrize(
    "edits", [1, 2], ids=["all linked", "linked only through their original"]
)
def test_comparison_count_is_linear_in_near_duplicate_cluster_size(
    spark, monkeypatch, edits
):
    monkeypatch.setattr(linking, "TILE_TEXTS", 10)
    original_compare = linking._compare
    comparison_counts = []

    def compare_spy(assigned_df, partners_expr, similarity):
        comparison_counts.append(
            assigned_df.selectExpr(f"explode({partners_expr})").count()
        )
        return original_compare(assigned_df, partners_expr, similarity)

    monkeypatch.setattr(linking, "_compare", compare_spy)
    text_gen = RandomTextGenerator(2)
    base_text = text_gen.text(80)
    texts = [text_gen.edited(base_text, edits) for _ in range(1499)] + [base_text]
    groups_df = near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 1500)])
    assert sum(comparison_counts) < 6 * 1500


def test_large_cell_is_not_replicated_to_adjacent_small_cells(spark):
    large_cell_rows = [(id, "text", 1, 50, [id], [id]) for id in range(100)]
    small_cell_rows = [
        (100 + id, "text", 1, id, [id], [id]) for id in range(100) if id != 50
    ]
    schema = "id long, text string, copies long, cell long, probes array<long>, entries array<long>"
    candidates_df = table(spark, schema, large_cell_rows + small_cell_rows).selectExpr(
        "*", "0D AS centrality"
    )
    replicated_df = linking._assign_cells(candidates_df).filter("is_guest")
    assert_rows_equal(
        replicated_df.select("id", "cell"), [(row[0], 50) for row in small_cell_rows]
    )


def test_handles_null_ids_duplicate_rows_and_very_long_texts(spark):
    text_gen = RandomTextGenerator(3)
    text = text_gen.text(30)
    long_text = text_gen.text(120_000)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (3, text + " more"),
        (4, None),
        (5, None),
    ]
    rows += [
        (6, long_text),
        (7, text_gen.edited(long_text, 50)),
        (8, long_text[: len(long_text) // 2] + text_gen.text(60_000)),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = [
        (None, None),
        (2, 2),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 6),
        (8, 8),
    ]
    assert_rows_equal(
        near_duplicate_groups(docs_df).select("doc_id", "component_id"), expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id"), zip([None, 2, 4, 5, 6, 8]))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_allocation_is_optimal_for_nondecreasing_marginal_costs():
    rng = np.random.default_rng(4)
    for units in range(1, 11):
        first_unit_costs = rng.integers(0, 20, 5)
        costs = np.column_stack(
            [
                np.zeros(5),
                first_unit_costs,
                2 * first_unit_costs + rng.integers(0, 20, 5),
            ]
        )
        allocation = allocate_segment_units(
            first_unit_costs, costs[:, 2] - first_unit_costs, units
        )
        min_cost = min(
            costs[range(5), candidate].sum()
            for candidate in product(range(3), repeat=5)
            if sum(candidate) == units
        )
        assert (
            allocation.sum() == units and costs[range(5), allocation].sum() == min_cost
        )


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = f"{sample_data}/sf0.01"
    assert_rows_equal(
        queries.near_duplicates(spark, data_dir),
        run_reference_sql(data_dir, "near_duplicates"),
    )
