from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

from rosterlake.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, table


def lengths(spark, rows):
    return with_clashing_columns(table(spark, "doc_id long, n_tokens long", rows))


def test_best_fit_picks_lowest_cost_per_token_and_shrinks_last_sequence():
    sequences, positions, filled, capacities = pack_best_fit(
        [13, 6, 5, 3, 3, 3, 2], {4: 5.0, 8: 8.0, 16: 20.0}
    )
    assert sequences.tolist() == [0, 1, 2, 0, 2, 3, 1] and positions.tolist() == [
        0,
        0,
        0,
        13,
        5,
        0,
        6,
    ]
    assert filled.tolist() == [16, 8, 8, 3] and capacities.tolist() == [16, 8, 8, 4]


def test_best_fit_matches_brute_force():
    sizes = sorted(Random(15).choices(range(1, 41), k=400), reverse=True)
    free_space = []
    expected = []
    for size in sizes:
        if max(free_space, default=0) < size:
            free_space.append(25 if size <= 25 else 40)
        expected.append(
            min((free, i) for i, free in enumerate(free_space) if free >= size)[1]
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, {10: 12.0, 25: 25.0, 40: 44.0})[0].tolist() == expected


def test_packs_each_token_once_with_low_padding(spark):
    rng = Random(16)
    rows = [(id, int(rng.lognormvariate(6.4, 1)) + 1) for id in range(3000)]
    rows += [
        (None, 7),
        (5000, 8192),
        (5001, 8193),
        (5002, 1_000_000),
        *[(5003, 100)] * 3,
        (5004, 0),
        (5005, None),
    ]
    placements = pack_sequences(
        lengths(spark, rows).repartition(5), pieces_per_pool=1000
    ).collect()

    chunks = [
        (id, start, min(8192, size - start))
        for id, size in rows
        for start in range(0, size or 0, 8192)
    ]
    assert Counter(row[:3] for row in placements) == Counter(chunks)
    sequences = defaultdict(list)
    for row in sorted(placements, key=lambda row: row.position):
        sequences[row.sequence_id, row.sequence_tokens, row.capacity].append(row)
    assert len({key[0] for key in sequences}) == len(sequences)
    for (_, tokens, capacity), members in sequences.items():
        assert [*(row.position for row in members), tokens] == [
            0,
            *accumulate(row.n_tokens for row in members),
        ]
        assert capacity == min(length for length in SEQUENCE_COSTS if length >= tokens)
    assert sum(key[1] for key in sequences) > 0.985 * sum(key[2] for key in sequences)
    assert_rows_equal(
        pack_sequences(lengths(spark, rows[::-1]), pieces_per_pool=1000), placements
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(lengths(spark, [])).isEmpty()
