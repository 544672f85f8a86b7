from itertools import combinations
from random import Random

import pytest

from rosterlake.operators import similarity
from tests.support import assert_rows_equal, table


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j + 1] + 1,
                    current[-1] + 1,
                    previous[j] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def generate_misspelled_names() -> list[tuple[int, int, str]]:
    """Generate synthetic names of varying length across two blocking keys, each with up to three random edits."""
    rng, rows = Random(6), []
    names = [
        "",
        "a",
        "ab b",
        "aña lía",
        "ana 😀 quispe",
        "aaaaaaaaa",
        "maria del valle rojas",
    ]
    for key in range(260):
        chars = list(rng.choice(names))
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "b", "ñ", "😀"])
        rows.append((key, key % 2, "".join(chars)))
    return rows


@pytest.mark.parametrize(
    "crowd", [similarity.MAX_TEXTS_PER_SIGNATURE, 3], ids=["one pass", "refined"]
)
def test_similar_pairs_match_brute_force(spark, crowd):
    rows = generate_misspelled_names()
    expected = [
        (a, b, block, distance)
        for (a, block, left), (b, other_block, right) in combinations(rows, 2)
        if block == other_block and (distance := edit_distance(left, right)) <= 2
    ]
    names_df = table(
        spark,
        "key int, block int, name string",
        [*rows, (-1, 0, None), (-2, None, "a")],
    )
    assert_rows_equal(
        similarity.find_similar_pairs(names_df, "key", "name", ["block"], crowd),
        expected,
    )


def test_name_spanning_multiple_tiles_emits_each_pair_once(spark):
    names_df = spark.range(1200).selectExpr(
        "id", "1 AS block", "if(id < 1100, 'ana li', 'ana lu') AS name"
    )
    pairs_df = similarity.find_similar_pairs(names_df, "id", "name", ["block"]).filter(
        "key_a < key_b"
    )
    stats_df = pairs_df.selectExpr(
        "count(*)", "count(DISTINCT key_a * 1200 + key_b)", "sum(edit_distance)"
    )
    assert_rows_equal(stats_df, [(1200 * 1199 // 2, 1200 * 1199 // 2, 1100 * 100)])
