from hashlib import sha256

from pyspark.sql.functions import length

from rosterlake.llm import queries
from rosterlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.support import make_documents_df, run_reference_sql
from tests.support import assert_rows_equal

LONG_TEXT = "word " * 400_000

# Each case lists the input (doc_id, text) followed by the expected (keep_id, group_size, kept).
CASES = [
    (1, "a b", 3, 4, False),
    (2, "ab", 3, 4, False),
    (3, "a\t\n\v\f\rb", 3, 4, True),
    (4, "a     b", 3, 4, False),
    (5, "A b", 5, 1, True),
    (6, "a\u00a0b", 6, 1, True),
    (7, None, 9, 3, False),
    (8, "", 9, 3, False),
    (9, " ", 9, 3, True),
    (10, "twice", 10, 2, True),
    (10, "twice", 10, 2, True),
    (10, "the id is reused", 10, 1, True),
    (None, "😀 tie", 11, 2, False),
    (11, "😀ti e", 11, 2, True),
    (None, "nameless", None, 1, True),
    (12, LONG_TEXT + "x", 12, 1, True),
    (13, LONG_TEXT + "y", 13, 1, True),
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    groups_df = exact_duplicate_groups(
        make_documents_df(spark, [case[:2] for case in CASES])
    )
    digests = [
        sha256(b"".join((case[1] or "").encode().split())).hexdigest() for case in CASES
    ]
    assert_rows_equal(
        groups_df,
        [(case[0], *case[2:], digest) for case, digest in zip(CASES, digests)],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    groups_df = exact_duplicate_groups(
        make_documents_df(spark, [case[:2] for case in CASES]),
        lambda text: length(text) % 2,
    )
    assert_rows_equal(
        groups_df.drop("digest"), [(case[0], *case[2:]) for case in CASES]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = make_documents_df(spark, [case[:2] for case in CASES])
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        {case[:2] for case in CASES if case[-1]},
    )


def test_hot_key_across_all_partitions_forms_one_group(spark):
    docs_df = spark.range(0, 9000, 1, 30).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    hot_key_counts_df = (
        exact_duplicate_groups(docs_df)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert_rows_equal(hot_key_counts_df, [(1, 3000, True, 1), (1, 3000, False, 2999)])


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = f"{sample_data}/sf0.01"
    assert_rows_equal(
        queries.exact_duplicates(spark, data_dir),
        run_reference_sql(data_dir, "exact_duplicates"),
    )
