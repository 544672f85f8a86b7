"""Test helpers for the text operators. All texts, insults and URLs in these tests are synthetic."""

import re
from collections.abc import Iterable
from itertools import combinations
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlake import cross_checks
from tests.support import table

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = """
    block cell content count digest fold id keep_id label lot n_tokens place rank row row_key salt score seed start
    tokens quality toxic host good odd.name
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "\0",
    "ñandú 😀 É ß",
    "<|endoftext|>",
]


class RandomTextGenerator(Random):
    """Generate text from random words that are very unlikely to repeat."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices("abdeéfgiklmnoprstu", k=self.randint(3, 11)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def sentences(self, count: int) -> str:
        return " ".join(
            self.text(self.randint(4, 14)).capitalize() + "." for _ in range(count)
        )

    def edited(self, text: str, max_edits: int) -> str:
        """Return the text with up to ``max_edits`` random word substitutions, insertions or deletions."""
        words = text.split(" ")
        for _ in range(max_edits):
            position = self.randint(0, len(words))
            words[position : position + self.randint(0, 1)] = self.words(
                self.randint(0, 1)
            )
        return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose column name collisions."""
    return with_clashing_columns(
        table(spark, "doc_id long, text string", rows).repartition(3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def get_shingles(text: str | None, width: int = 5) -> set[str]:
    words = split_words(text)
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_links_brute_force(sets: dict, threshold_percent: int = 75) -> list[tuple]:
    """Compare all pairs of sets and return the key pairs that meet the Jaccard similarity threshold."""

    def meets_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    return [
        (left, right)
        for left, right in combinations(sets, 2)
        if meets_threshold(sets[left], sets[right])
    ]


def find_connected_components(keys: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each key to the smallest key in its connected component."""
    components = {key: {key} for key in keys}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {key: min(component) for key, component in components.items()}


def run_reference_sql(data_dir: str, name: str) -> list[tuple]:
    """Run the named reference query in DuckDB against the documents in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(cross_checks.load_statement(name)).fetchall()
