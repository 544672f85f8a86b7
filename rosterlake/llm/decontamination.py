"""Finding benchmark text in training documents although words were swapped, in DataFrame functions alone.

A spaced seed is a hash of the tokens at the ones of a mask; the tokens at its zeros may be anything. The masks are
chosen so that any window with few enough substitutions leaves at least one seed whole (Kucherov et al., "Multiseed
Lossless Filtration", 2005). Documents look their seeds up among the benchmark's while they are scanned. Only a hit
is shuffled, with the few tokens around it, and is verified against the tokens around the benchmark's seed.
"""

import math
import operator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterlake.llm.corpus import (
    row_key,
    materialize_with_shuffle_cleanup,
    text_or_empty,
)
from rosterlake.sources.scratch import materialize_with_cleanup

# About so many seeds of eight bytes are broadcast at a time. A larger benchmark takes a scan for each such block.
SEEDS_PER_BROADCAST = 4_000_000

# The hits on one seed are spread over so many tasks, for passages that a large share of all documents quote.
_SALTS = 8


@dataclass(frozen=True)
class SpacedSeeds:
    """A document overlaps an item if ``window`` tokens in a row agree in all but ``substitutions`` places.

    Tokens are runs of letters, marks and digits, in lower case. A place beyond the end of either text disagrees.
    An item that is too short for that must agree in full. One that is shorter than every mask is its own seed.
    """

    masks: tuple[str, ...] = ("1111101", "1011000111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {shift + place for place in self.places(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose tokens {changed} are substituted"
                )

    @staticmethod
    def places(mask: str) -> list[int]:
        """The offsets of the tokens that a mask looks at."""
        return [place for place, flag in enumerate(mask) if flag == "1"]

    @property
    def surroundings(self) -> range:
        """The offsets from a seed of all the tokens that may lie in one window with it."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The verified overlaps of documents with the items (``item_id``, ``text``) of a benchmark.

    One row per document, item and alignment: ``doc_id``, ``item_id``, the overlap's first token in either, from 0,
    as ``doc_start`` and ``item_start``, and ``n_tokens`` up to its last agreeing one. Repeated rows appear once.
    """
    overlaps = materialize_with_cleanup(
        partial(_compute_overlaps, documents, benchmark, seeds)
    )
    return overlaps.select(
        "row_key.doc_id", "item_id", "doc_start", "item_start", "n_tokens"
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """One row per row: ``doc_id``, ``contaminated``, the sorted ``item_ids`` and the ``longest_overlap`` in tokens.

    Null and empty texts overlap nothing, on either side, and an empty benchmark flags nothing. Rows with a null or
    repeated id are judged by their own text. An item with a null id flags documents but is not listed. Texts of any
    length are searched whole.
    """
    overlaps = materialize_with_cleanup(
        partial(_compute_overlaps, documents, benchmark, seeds)
    )
    found = overlaps.groupBy("row_key").agg(
        collect_set("item_id").alias("items"), F.max("n_tokens").alias("longest")
    )
    flagged = documents.select(row_key()).join(found, "row_key", "left")
    return flagged.selectExpr(
        "row_key.doc_id",
        "longest IS NOT NULL AS contaminated",
        "sort_array(coalesce(items, array())) AS item_ids",
        "zeroifnull(longest) AS longest_overlap",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Keep the rows that ``flag_contaminated`` does not flag."""
    contaminated = materialize_with_cleanup(
        lambda: _compute_overlaps(documents, benchmark, seeds)
        .select("row_key")
        .distinct()
    )
    keyed = documents.select(row_key(), struct("*").alias("row"))
    return keyed.join(contaminated, "row_key", "left_anti").select("row.*")


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    lengths = benchmark.select(size(_tokenize()).alias("length"))
    too_short = (
        lengths.filter(col("length").between(1, min(map(len, seeds.masks)) - 1))
        .distinct()
        .collect()
    )
    masks = [*seeds.masks, *sorted("1" * row.length for row in too_short)]
    fits = f"if(mask < {len(seeds.masks)}, place + span <= size(tokens), place = 0 AND span = size(tokens))"
    whole_seeds = _generate_seeds(benchmark, col("item_id"), masks).filter(fits)
    needed = least(size("tokens"), lit(seeds.window - seeds.substitutions)).alias(
        "needed"
    )
    item_columns = [
        "item_id",
        col("place").alias("item_place"),
        _context_tokens(seeds).alias("item_tokens"),
        needed,
    ]
    items = materialize_with_shuffle_cleanup(whole_seeds.select("seed", *item_columns))

    blocks = max(math.ceil(items.count() / SEEDS_PER_BROADCAST), 1)
    scanned = _generate_seeds(documents, row_key(), masks)
    salt = pmod(xxhash64("row_key"), _SALTS).alias("salt")
    agreements = []
    for block in range(blocks):
        sought = items.filter(pmod("seed", blocks) == block)
        hits = scanned.join(
            broadcast(sought.select("seed").distinct()), "seed", "left_semi"
        )
        hits = hits.select(
            "seed", salt, "row_key", "place", _context_tokens(seeds).alias("doc_tokens")
        )
        salted = sought.selectExpr("*", f"explode(sequence(0L, {_SALTS - 1})) AS salt")
        agreements.append(
            materialize_with_shuffle_cleanup(
                _verify_hits(hits.join(salted.hint("merge"), ["seed", "salt"]), seeds)
            )
        )

    alignments = reduce(DataFrame.union, agreements).groupBy(
        "row_key", "item_id", "shift"
    )
    return alignments.agg(
        F.min("first").alias("doc_start"),
        (F.min("first") - col("shift")).alias("item_start"),
        (F.max("last") - F.min("first") + 1).alias("n_tokens"),
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _generate_seeds(texts: DataFrame, key: Column, masks: list[str]) -> DataFrame:
    """The ``seed`` of each mask at each ``place``. Within generated code, the array of ``tokens`` is not copied."""
    tokenized = texts.select(
        key, transform(_tokenize(), lambda word: xxhash64(word)).alias("tokens")
    )
    # An inner explode would make the optimizer test for an empty array first, and so tokenize the text again.
    places = tokenized.select("*", posexplode_outer("tokens").alias("place", "token"))
    hashes = [
        xxhash64(
            lit(number),
            *(
                get("tokens", col("place") + offset)
                for offset in SpacedSeeds.places(mask)
            ),
        )
        for number, mask in enumerate(masks)
    ]
    seeded = places.select("*", posexplode(array(*hashes)).alias("mask", "seed"))
    return seeded.withColumn("span", get(lit([len(mask) for mask in masks]), "mask"))


def _context_tokens(seeds: SpacedSeeds) -> Column:
    return array(
        *(get("tokens", col("place") + offset) for offset in seeds.surroundings)
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """The ``first`` and ``last`` agreeing token of the windows around each hit in which enough tokens agree."""
    offsets = seeds.surroundings
    agreeing = col("agreeing")
    bits = [
        expr(f"if(doc_tokens[{at}] = item_tokens[{at}], {1 << at}L, 0L)")
        for at in range(len(offsets))
    ]
    windows = [
        agreeing.bitwiseAND((2**seeds.window - 1) << start)
        for start in range(len(offsets) - seeds.window + 1)
    ]
    passing = [
        when(bit_count(window) >= col("needed"), window).otherwise(0)
        for window in windows
    ]
    return (
        hits.withColumn("agreeing", reduce(operator.add, bits))
        .select(
            "*",
            explode(
                array(reduce(lambda one, other: one.bitwiseOR(other), passing))
            ).alias("passed"),
        )
        .filter("passed != 0")
        .selectExpr(
            "row_key",
            "item_id",
            "place - item_place AS shift",
            f"place + {offsets[0]}L + bit_count((passed & -passed) - 1) AS first",
            f"place + {offsets[0]}L + length(bin(passed)) - 1 AS last",
        )
    )
