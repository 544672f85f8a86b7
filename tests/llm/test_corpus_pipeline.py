"""Test the corpus pipeline end to end. All documents, including the toxic ones, are synthetic."""

import pytest

import corpus_pipeline
from rosterlake.sources.scratch import materialize
from tests.llm.support import RandomTextGenerator, make_documents_df
from tests.support import assert_rows_equal, table


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows, toxicity_labels=(), benchmark_items=()) -> str:
        make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, "doc_id long, toxic int", toxicity_labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table(spark, "item_id long, text string", benchmark_items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_drops_only_its_target_rows(spark, write_corpus):
    text_gen = RandomTextGenerator(25)
    clean_rows = [(id, text_gen.sentences(12)) for id in range(100)]
    benchmark_item = text_gen.text(20)
    retained_rows = [
        *clean_rows,
        (None, text_gen.sentences(12)),
        (100, None),
        (101, text_gen.sentences(3000)),
    ]
    dropped_by_stage = {
        "toxicity": [
            (id, f"{text_gen.sentences(6)} worthless moron {text_gen.sentences(6)}")
            for id in range(200, 250)
        ],
        "exact_dedup": [
            clean_rows[0],
            (300, clean_rows[1][1].replace(" ", "\n")),
            (301, ""),
        ],
        "jaccard_join": [
            (400, text_gen.edited(clean_rows[2][1], 1) + " More."),
            (401, clean_rows[2][1] + " The end."),
        ],
        "decontamination": [(500, f"{text_gen.sentences(9)} {benchmark_item}")],
    }
    remaining_rows = retained_rows + [
        row for rows in dropped_by_stage.values() for row in rows
    ]
    data_dir = write_corpus(
        remaining_rows,
        [(id, int(id >= 200)) for id in [*range(80), *range(200, 240)]],
        [(1, benchmark_item)],
    )

    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert docs_df.dtypes == source_df.dtypes
        assert_rows_equal(docs_df.select("doc_id", "text"), remaining_rows)

    chunks_df = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(
        chunks_df.filter("token_start = 0").select("doc_id"),
        [row[:1] for row in retained_rows],
    )
    assert_rows_equal(chunks_df.filter("doc_id = 100").select("n_tokens"), [(1,)])


def test_empty_corpus_returns_no_sequences(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([])).isEmpty()
