from itertools import groupby

import pytest
from pyspark.sql.functions import crc32, lit

from rosterlake.llm import linking, paragraph_dedup
from rosterlake.llm.paragraph_dedup import DedupRules, remove_repeated_paragraphs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    find_links_brute_force,
    find_connected_components,
    make_documents_df,
    get_shingles,
)
from tests.support import assert_rows_equal, collect_stage_metrics


def test_lsh_banding_meets_recall_with_max_rows_per_band_within_hash_budget():
    assert DedupRules().banding() == (19, 4)
    assert 1 - (1 - 0.75**4) ** 18 < 0.999 <= 1 - (1 - 0.75**4) ** 19
    with pytest.raises(ValueError, match="cannot reach"):
        DedupRules(max_hashes=3).banding()


def test_keeps_paragraphs_only_in_first_document_of_each_component(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_TEXTS", 12)
    gen = RandomTextGenerator(5)
    shared = [gen.text(length) for length in (12, 24, 25, 40, 70, 70, 150)]

    def generate_paragraph() -> str:
        return gen.choice(
            [gen.text(40), gen.edited(gen.choice(shared), gen.randrange(4))]
        )

    texts = [[generate_paragraph() for _ in range(4)] for _ in range(150)]
    units = {}
    for id, text in enumerate(texts):
        for _, run in groupby(
            enumerate(text),
            lambda line: line[0] if len(line[1].split()) >= 25 else None,
        ):
            line_indices, lines = zip(*run)
            units[id, line_indices] = " ".join(lines)
    shingle_sets = {
        key: get_shingles(unit)
        for key, unit in units.items()
        if len(unit.split()) >= 25
    }
    components = find_connected_components(
        shingle_sets, find_links_brute_force(shingle_sets)
    )
    removed = {
        (id, i)
        for (id, line_indices), root in components.items()
        if root[0] != id
        for i in line_indices
    }
    assert len(removed) > 100

    corpus_df = make_documents_df(spark, enumerate(map("\n".join, texts)))
    for row in remove_repeated_paragraphs(
        corpus_df, DedupRules(passage_words=900, excerpt_words=900)
    ).collect():
        expected = [
            line
            for i, line in enumerate(texts[row.doc_id])
            if (row.doc_id, i) not in removed
        ]
        assert list(filter(None, row.text.split("\n"))) == expected


def test_removes_inline_duplicate_passage_and_preserves_surrounding_text(spark):
    gen, parts = RandomTextGenerator(6), []
    for length in [31, *[50] * 40, 51, 200]:
        passage = gen.text(length)
        parts += [
            (gen.text(gen.randrange(60)), passage, gen.text(gen.randrange(30, 60)))
            for _ in range(2)
        ]
    texts = [" ".join(part).lstrip() for part in parts]
    for row in remove_repeated_paragraphs(
        make_documents_df(spark, enumerate(texts))
    ).collect():
        passage, original = parts[row.doc_id][1], texts[row.doc_id].encode()
        if row.doc_id % 2 == 0 or len(passage.split()) < 32:
            assert (row.text, row.n_removed, row.removed_bytes) == (
                texts[row.doc_id],
                0,
                0,
            )
        else:
            ((start, end, canonical_doc_id),) = row.spans
            assert (
                original[start:end].decode() == passage
                and canonical_doc_id == row.doc_id - 1
            )
            assert (
                row.text.encode() == original[:start] + original[end:]
                and row.removed_bytes == end - start
            )


def test_removes_entire_passage_when_split_across_earlier_documents(spark):
    gen = RandomTextGenerator(12)
    source = gen.words(400)
    excerpts = [
        range(start, start + gen.randint(50, 90))
        for start in gen.choices(range(310), k=60)
    ]
    docs = [
        [*gen.words(60), *(source[i] for i in excerpt), *gen.words(gen.randrange(30))]
        for excerpt in excerpts
    ]
    texts = [
        "".join(word + gen.choice([" ", "  ", "\t"]) for word in doc) for doc in docs
    ]

    def get_duplicate_words(id: int, min_overlap: int) -> set[str]:
        overlaps = (set(excerpts[id]) & set(earlier) for earlier in excerpts[:id])
        return {
            source[i]
            for overlap in overlaps
            if len(overlap) >= min_overlap
            for i in overlap
        }

    for row in remove_repeated_paragraphs(
        make_documents_df(spark, enumerate(texts))
    ).collect():
        removed = {
            w.decode()
            for start, end, _ in row.spans
            for w in texts[row.doc_id].encode()[start:end].split()
        }
        assert (
            get_duplicate_words(row.doc_id, 50)
            <= removed
            <= get_duplicate_words(row.doc_id, 32)
        )


def test_passage_extension_shuffles_fewer_records_than_input_words(spark):
    gen, cleaned = RandomTextGenerator(14), []
    passages = [gen.text(50) for _ in range(40)] * 5
    corpus_df = make_documents_df(
        spark,
        enumerate(f"{gen.text(20)} {passage} {gen.text(20)}" for passage in passages),
    )
    stages = collect_stage_metrics(
        spark, lambda: cleaned.extend(remove_repeated_paragraphs(corpus_df).collect())
    )
    expected = [
        (id, len(passage.encode()) if id >= 40 else 0)
        for id, passage in enumerate(passages)
    ]
    assert_rows_equal([(row.doc_id, row.removed_bytes) for row in cleaned], expected)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 20 * len(passages)


def test_passage_extension_is_consistent_across_hot_key_filters_and_batches(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    gen = RandomTextGenerator(15)
    source = gen.words(200)
    excerpts = [
        " ".join(source[i : i + gen.randint(45, 90)])
        for i in gen.choices(range(0, 120, 5), k=90)
    ]
    texts = [
        f"{gen.text(gen.choice([0, 9]))} {gen.edited(excerpt, gen.randrange(2))}"
        for excerpt in excerpts
    ]
    corpus_df = make_documents_df(
        spark, [(id % 80, text) for id, text in enumerate(texts)]
    )
    results = []
    for is_hot in (None, crc32("id") % 2 == 0, lit(True)):
        monkeypatch.setattr(
            paragraph_dedup, "hot_key_filter", lambda *_, is_hot=is_hot: is_hot
        )
        results.append(remove_repeated_paragraphs(corpus_df).collect())
        assert_rows_equal(results[-1], results[0])
    assert sum(row.n_removed for row in results[0]) > 60


def test_deduplicates_short_line_runs_and_short_documents_but_not_isolated_short_lines(
    spark,
):
    gen = RandomTextGenerator(13)
    lines = f"{gen.text(21)}\n\n{gen.text(16)}"
    footer = gen.text(15)
    short_doc = gen.text(3)
    prefix, suffix = gen.text(30), gen.text(30)
    unchanged = [
        lines,
        short_doc,
        *(f"{footer}\n{gen.text(30)}\n{footer}" for _ in range(6)),
    ]
    changed = {
        lines: "",
        short_doc: "",
        f"{lines} more": "",
        f"{prefix}\n{lines}\n{suffix}": f"{prefix}\n\n{suffix}",
    }
    cleaned_df = remove_repeated_paragraphs(
        make_documents_df(spark, enumerate([*unchanged, *changed]))
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        list(enumerate([*unchanged, *changed.values()])),
    )


def test_preserves_edge_case_rows_and_finds_duplicate_at_end_of_long_text(spark):
    gen = RandomTextGenerator(7)
    paragraph = gen.text(30)
    unshared = gen.text(60)
    long_text = gen.text(150_000)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, paragraph),
        (10, paragraph),
        (None, paragraph),
        (11, f"{unshared}\n{unshared}"),
    ]
    unchanged += [(12, "la " * 500), (13, "the id is reused")]
    cleaned_df = remove_repeated_paragraphs(
        make_documents_df(
            spark, [*unchanged, (13, f"{long_text}\n{paragraph.replace('a', 'A')}")]
        )
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [*unchanged, (13, f"{long_text}\n")]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "short")], [(1, None)]],
    ids=["no rows", "no paragraphs", "no words"],
)
def test_input_without_paragraphs_is_unchanged(spark, rows):
    assert_rows_equal(
        remove_repeated_paragraphs(make_documents_df(spark, rows)).select(
            "doc_id", "text"
        ),
        rows,
    )
