from itertools import combinations

import pytest
import regex

from rosterlake.llm import decontamination
from rosterlake.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, table


def make_benchmark_df(spark, items):
    return with_clashing_columns(table(spark, "item_id long, text string", items))


def overlaps_brute_force(text: str, item: str) -> bool:
    """Return whether the text overlaps the benchmark item by checking every alignment and token window."""
    doc_tokens, item_tokens = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", value.lower()) for value in (text, item)
    )
    for offset in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            0 <= i + offset < len(doc_tokens) and doc_tokens[i + offset] == token
            for i, token in enumerate(item_tokens)
        ]
        if any(
            sum(matches[start : start + 13]) >= min(11, len(item_tokens))
            for start in range(len(item_tokens))
        ):
            return True
    return False


def test_tolerates_at_most_two_substitutions_per_window(spark):
    item = RandomTextGenerator(8).words(13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            ["so", *("x" if i in positions else word for i, word in enumerate(item))]
        )
        for positions in substitutions
    ]
    flags_df = flag_contaminated(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(5, " ".join(item))]),
    )
    assert_rows_equal(
        flags_df.select("doc_id", "contaminated"),
        [(id, len(positions) <= 2) for id, positions in enumerate(substitutions)],
    )


def test_flags_match_brute_force_when_benchmark_is_split_across_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SEEDS_PER_BROADCAST", 100)
    text_gen = RandomTextGenerator(9)
    items = [text_gen.text(length) for length in (6, 7, 10, 11, 12, 14, 30)] + [
        " ".join(text_gen.choices("abc", k=40))
    ]
    texts = [
        f"{text_gen.text(text_gen.randrange(3))} {text_gen.edited(item, n % 8)}"
        for item in items
        for n in range(24)
    ]
    texts += [" ".join(text_gen.choices("abc", k=60)) for _ in range(40)]
    expected = [
        (id, [n for n, item in enumerate(items) if overlaps_brute_force(text, item)])
        for id, text in enumerate(texts)
    ]
    flags_df = flag_contaminated(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert_rows_equal(flags_df.select("doc_id", "item_ids"), expected)


def test_handles_case_punctuation_edge_case_rows_and_overlap_at_end_of_long_text(spark):
    text_gen = RandomTextGenerator(10)
    item = text_gen.words(20)
    excerpt = ",\n".join(item[3:]).upper()
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "nameless"),
        (20, "the id is reused"),
    ]
    contaminated_rows = [
        (20, excerpt),
        (20, excerpt),
        (None, excerpt),
        (21, f"{text_gen.text(100_000)} {excerpt}"),
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows)
    single_word_id = EDGE_CASE_TEXTS.index("one")
    clean_rows.remove((single_word_id, "one"))
    benchmark_df = make_benchmark_df(
        spark,
        [(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, ""), (None, "one")],
    )

    expected = [
        (20, 1, 0, 3, 17),
        (None, 1, 0, 3, 17),
        (21, 1, 100_000, 3, 17),
        (single_word_id, None, 0, 0, 1),
    ]
    expected += [
        (21, None, i, 0, 1)
        for i, word in enumerate(contaminated_rows[-1][1].split())
        if word == "one"
    ]
    assert_rows_equal(find_benchmark_overlaps(docs_df, benchmark_df), expected)
    flagged_rows = [(id, True, [1], 17) for id in (20, 20, None, 21)] + [
        (single_word_id, True, [], 1)
    ]
    assert_rows_equal(
        flag_contaminated(docs_df, benchmark_df),
        flagged_rows + [(id, False, [], 0) for id, _ in clean_rows],
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_items_shorter_than_every_mask_require_full_match(spark):
    text_gen = RandomTextGenerator(12)
    texts = []
    expected = []
    items = {length: text_gen.words(length) for length in range(1, 7)}
    for length, item in items.items():
        for prefix_length, suffix_length in [(0, 0), (0, 20), (20, 0), (3, 3)]:
            expected.append((len(texts), length, prefix_length, 0, length))
            for excerpt in (item, [*item[:-1], "x"], item[1:]):
                texts.append(
                    " ".join(
                        [
                            *text_gen.words(prefix_length),
                            *excerpt,
                            *text_gen.words(suffix_length),
                        ]
                    )
                )
    benchmark_df = make_benchmark_df(
        spark, [(length, " ".join(item)) for length, item in items.items()]
    )
    assert_rows_equal(
        find_benchmark_overlaps(
            make_documents_df(spark, enumerate(texts)), benchmark_df
        ),
        expected,
    )


def test_empty_inputs_flag_no_documents(spark):
    assert_rows_equal(
        flag_contaminated(
            make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
        ),
        [(1, False, [], 0)],
    )
    assert flag_contaminated(
        make_documents_df(spark, []),
        make_benchmark_df(spark, [(1, RandomTextGenerator(11).text(20))]),
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="masks miss"):
        SpacedSeeds(masks=("111111",))
