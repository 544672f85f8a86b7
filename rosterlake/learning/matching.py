"""Unsupervised entity resolution: identify accounts that belong to the same person.

Candidate pairs come from blocking on exact matches of any two identifying fields, so typos or missing values in the
other fields do not hide a match. Each pair is reduced to an agreement pattern and scored with the Fellegi-Sunter
model (1969), extended with Winkler's third class for household members, who share an address and a phone but are
different people. Non-match probabilities are estimated from random pairs, and expectation-maximisation fits the other
two classes on the candidates. Likely matches are then clustered into persons using connected components.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_get,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    levenshtein,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    when,
    xxhash64,
)

from rosterlake.functions.rules import first_match
from rosterlake.functions.text import (
    document_key,
    email_key,
    empty_to_null,
    fingerprint,
    phone_key,
)
from rosterlake.layers import LEARNED
from rosterlake.operators import graph
from rosterlake.operators.similarity import find_similar_pairs
from rosterlake.operators.skew import join_lookup, with_group_aggregates
from rosterlake.plans import models
from rosterlake.schemas import DOUBLE, build_schema
from rosterlake.sources.scratch import materialize_with_cleanup, materialize
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse

MATCH_THRESHOLD = 0.9

# Maximum block size for all-pairs comparison. Oversized blocks are split further.
MAX_BLOCK = 20

_RANDOM_PAIRS_PER_GROUP = 1_000

MATCH_CLASSES = ("same_person", "same_household", "strangers")
AGREEMENT_LEVELS = ("different", "close", "equal")
DIFFERENT, CLOSE, EQUAL, MISSING = range(4)

# Per field: the maximum edit distance for a close match, and the prior probabilities of an exact match for
# same-person and same-household pairs. The least selective fields come last.
FIELDS = {
    "document": (1, (0.60, 0.02)),
    "email": (2, (0.30, 0.30)),
    "phone": (1, (0.50, 0.50)),
    "address": (2, (0.60, 0.80)),
    "last_name": (2, (0.80, 0.30)),
    "birth_date": (1, (0.90, 0.02)),
    "first_name": (1, (0.90, 0.05)),
}

# Weight of the prior, as a pseudo-count of pairs per class. It keeps the classes separated on small datasets.
_PRIOR_WEIGHT = 20.0
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-6

MATCH_MODEL = TableSpec(
    LEARNED,
    "person_match_model",
    build_schema(
        ["kind", "pairs", "field", "level", "probability"],
        pairs=DOUBLE,
        probability=DOUBLE,
    ),
)


@dataclass(frozen=True)
class MatchModel:
    """Model parameters: the number of ``pairs`` per class and agreement-level ``probabilities`` by class and field."""

    pairs: np.ndarray
    probabilities: np.ndarray

    def match_probability(self) -> Column:
        """Return the posterior probability that a pair is the same person. Missing fields contribute no evidence."""
        expected_counts = []
        for pair_count, field_probs in zip(self.pairs, self.probabilities, strict=True):
            expected_count = lit(float(pair_count))
            for field, level_probs in zip(FIELDS, field_probs, strict=True):
                expected_count *= lit([*level_probs.tolist(), 1.0])[col(field)]
            expected_counts.append(expected_count)
        return expected_counts[0] / sum(expected_counts)

    def rows(self) -> list[tuple]:
        """Return the model parameters as ``MATCH_MODEL`` rows."""
        fields = list(FIELDS)
        return [
            (
                MATCH_CLASSES[class_idx],
                self.pairs[class_idx],
                fields[field_idx],
                AGREEMENT_LEVELS[level],
                probability,
            )
            for (class_idx, field_idx, level), probability in np.ndenumerate(
                self.probabilities
            )
        ]


def build_normalized_profiles(staging: DataFrame) -> DataFrame:
    """Normalize case, spacing and punctuation in each account's identifying fields. Unusable values become null."""

    def normalize_text(name: str) -> Column:
        return empty_to_null(regexp_replace(lower(name), r"[^\p{L}\p{N}]", "")).alias(
            name
        )

    return models.filter_identified_players(staging).select(
        "player_id",
        *map(normalize_text, ["first_name", "last_name", "address"]),
        col("birth_date").cast("string"),
        document_key("national_id").alias("document"),
        phone_key("phone").alias("phone"),
        email_key(col("email")).alias("email"),
    )


def _agreement_level(field: str) -> Column:
    """Return a field's agreement level between the profile structs ``a`` and ``b``."""
    left = col(f"a.{field}")
    right = col(f"b.{field}")
    is_close = levenshtein(left, right, FIELDS[field][0]) >= 0
    levels = [
        (left.isNull() | right.isNull(), MISSING),
        (left == right, EQUAL),
        (is_close, CLOSE),
    ]
    return first_match(levels, DIFFERENT).alias(field)


def _build_blocking_keys(accounts: DataFrame) -> DataFrame:
    """Hash the values selected by the ``fields`` bitmask into a blocking key, ``token``. Skip a row if any is null."""
    is_selected = {
        field: bit_get("fields", lit(bit)) == 1 for bit, field in enumerate(FIELDS)
    }
    complete_df = accounts.filter(
        reduce(and_, (col(field).isNotNull() | ~is_selected[field] for field in FIELDS))
    )
    blocking_key = xxhash64(
        "fields", *(when(is_selected[field], col(field)) for field in FIELDS)
    )
    return complete_df.select(
        col("player_id").alias("member"), "fields", blocking_key.alias("token")
    )


def _with_block_sizes(blocks: DataFrame) -> DataFrame:
    """Add each block's ``size`` and minimum member id (``parent``), and drop singleton blocks."""
    return materialize(
        with_group_aggregates(
            blocks, "token", parent=F.min("member"), size=count("*")
        ).filter("size > 1")
    )


def _refine_blocks(large_blocks: DataFrame) -> DataFrame:
    """Split two-field blocks by every combination of later fields, so each larger field set is generated once."""
    mask = col("fields")
    full_mask = lit(2 ** len(FIELDS) - 1)
    extended_masks = sequence(
        mask, full_mask, expr("shiftleft(1, length(bin(fields)))")
    )
    return _build_blocking_keys(
        large_blocks.withColumn("fields", explode(array_remove(extended_masks, mask)))
    )


def _find_fuzzy_pairs(large_blocks: DataFrame) -> DataFrame:
    """Find all pairs within a block that are close, but not equal, on a field outside the blocking key."""
    values = [
        struct(lit(edits).alias("edits"), col(name).alias("value"))
        for name, (edits, _) in FIELDS.items()
    ]
    values_df = large_blocks.select(
        "member", "token", "fields", posexplode(array(*values)).alias("field", "other")
    )
    values_df = values_df.filter("bit_get(fields, field) = 0").select(
        "member", "token", "field", "other.*"
    )
    pairs = find_similar_pairs(
        values_df, "member", "value", ["token", "field", "edits"], with_equal=False
    )
    return pairs.filter("edit_distance <= edits").select("key_a", "key_b")


def _pair_with_representatives(large_blocks: DataFrame) -> DataFrame:
    """Pair each block member with the block's representatives: the smallest id per null pattern, at most 32.

    A differing value is evidence against a match but a null is not, so an account can only be represented by one
    with the same null pattern.
    """
    null_mask = sum(
        col(field).isNull().cast("int") * 2**bit for bit, field in enumerate(FIELDS)
    )
    representatives = large_blocks.groupBy("token", null_mask.alias("gaps")).agg(
        F.min("member").alias("first")
    )
    representatives = representatives.groupBy("token").agg(
        collect_list("first").alias("firsts")
    )
    joined = join_lookup(
        large_blocks.select("token", "member"), representatives, "token", "inner"
    )
    return joined.withColumn("first", explode("firsts")).selectExpr(
        "least(first, member)", "greatest(first, member)"
    )


def generate_candidate_pairs(
    accounts: DataFrame, max_block: int = MAX_BLOCK
) -> DataFrame:
    """Generate candidate pairs by blocking, with ``player_a < player_b``.

    Accounts with identical profiles are represented by their smallest id. Distinct profiles that agree on two or more
    fields are always paired if they are a close match on another field, regardless of block size, or if at most
    ``max_block`` profiles share all the values they agree on. Any remaining pair shares only the values of an
    oversized block. Each side is instead paired with the block's representative for the other side's null pattern,
    with which it agrees at least as well on every field.
    """
    fingerprinted = accounts.withColumn("profile", fingerprint(FIELDS).cast("string"))
    accounts = materialize(
        with_group_aggregates(fingerprinted, "profile", first=F.min("player_id")).drop(
            "profile"
        )
    )
    deduped = accounts.filter("player_id = first")
    join_condition = col("member") == col("player_id")
    two_field_masks = [
        2**low + 2**high for low, high in combinations(range(len(FIELDS)), 2)
    ]
    blocks = _with_block_sizes(
        _build_blocking_keys(
            deduped.withColumn("fields", explode(lit(two_field_masks)))
        )
    )
    is_oversized = col("size") > max_block
    pairs = accounts.select("first", "player_id").toDF("player_a", "player_b")
    if not blocks.filter(is_oversized).isEmpty():
        large_blocks = materialize(
            blocks.filter(is_oversized).join(deduped, join_condition)
        )
        blocks = blocks.unionByName(_with_block_sizes(_refine_blocks(large_blocks)))
        all_large_blocks = materialize(
            blocks.filter(is_oversized).join(deduped, join_condition)
        )
        pairs = pairs.union(_find_fuzzy_pairs(large_blocks)).union(
            _pair_with_representatives(all_large_blocks)
        )

    small_blocks = blocks.filter(~is_oversized).select("token", "member")
    block_pairs = (
        small_blocks.toDF("token", "player_a")
        .join(small_blocks.toDF("token", "player_b"), "token")
        .drop("token")
    )
    return pairs.union(block_pairs).filter("player_a < player_b").distinct()


def compare_candidate_pairs(accounts: DataFrame) -> DataFrame:
    """Compute per-field agreement levels for the pairs from ``generate_candidate_pairs``."""
    a, b = (
        accounts.select("player_id", struct(*FIELDS)).toDF(f"player_{side}", side)
        for side in "ab"
    )
    joined = join_lookup(
        materialize(generate_candidate_pairs(accounts).join(b, "player_b")),
        a,
        "player_a",
        "inner",
    )
    return joined.select("player_a", "player_b", *map(_agreement_level, FIELDS))


def compare_random_pairs(accounts: DataFrame) -> DataFrame:
    """Compute agreement levels for pseudo-random pairs by pairing each account with its predecessor in hash order."""
    id_hash = xxhash64("player_id")
    num_buckets = math.ceil(accounts.count() / _RANDOM_PAIRS_PER_GROUP) or 1
    window = Window.partitionBy(pmod(id_hash, num_buckets)).orderBy(
        id_hash, "player_id"
    )
    pairs = accounts.select(
        struct(*FIELDS).alias("a"), lag(struct(*FIELDS)).over(window).alias("b")
    )
    return pairs.select(*map(_agreement_level, FIELDS))


def _count_agreement_patterns(comparisons: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the one-hot encoded agreement patterns and their counts. There are at most 4**7 patterns."""
    patterns = np.array(
        sorted(comparisons.groupBy(*FIELDS).count().collect()), "int64"
    ).reshape(-1, len(FIELDS) + 1)
    return patterns[:, :-1, None] == np.arange(len(AGREEMENT_LEVELS)), patterns[
        :, -1
    ].astype(float)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def fit_match_model(candidates: DataFrame, random_pairs: DataFrame) -> MatchModel:
    """Fit the model to agreement pattern counts using EM. ``random_pairs`` must have one row per account."""
    one_hot, counts = _count_agreement_patterns(random_pairs)
    u_probs = _normalize_counts(np.einsum("p,pfl->fl", counts, one_hot) + 1)
    total_pairs = counts.sum() ** 2 / 2

    p_equal = np.array([field_priors for _, field_priors in FIELDS.values()]).T
    p_close = p_equal * (1 - p_equal) / 2
    priors = np.stack([1 - p_equal - p_close, p_close, p_equal], axis=-1)
    model = MatchModel(
        np.array([_PRIOR_WEIGHT, _PRIOR_WEIGHT, total_pairs]),
        np.array([*priors, u_probs]),
    )

    one_hot, counts = _count_agreement_patterns(candidates)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = model.pairs * np.exp(
            np.einsum("pfl,kfl->pk", one_hot, np.log(model.probabilities))
        )
        soft_counts = (counts[:, None] * _normalize_counts(expected_counts))[:, :-1]
        m_probs = _normalize_counts(
            np.einsum("pk,pfl->kfl", soft_counts, one_hot) + _PRIOR_WEIGHT * priors
        )
        max_delta = np.abs(m_probs - model.probabilities[:-1]).max()
        model = MatchModel(
            np.array([*soft_counts.sum(axis=0) + 1, total_pairs]),
            np.array([*m_probs, u_probs]),
        )
        if max_delta < _TOLERANCE:
            break
    return model


def resolve_persons(
    warehouse: Warehouse, staging: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Cluster accounts into persons, returning ``person_id``, ``person_accounts`` and ``match_probability`` for each.

    ``person_id`` is the smallest account id in the cluster. ``match_probability`` is the account's highest candidate
    score, or null if it has no candidates. The model and all scored pairs are persisted so matches can be explained.
    """
    accounts = materialize(build_normalized_profiles(staging))
    candidates = materialize_with_cleanup(lambda: compare_candidate_pairs(accounts))
    model = fit_match_model(candidates, compare_random_pairs(accounts))
    warehouse.table(MATCH_MODEL).replace_with_records(model.rows())
    scored_pairs = candidates.withColumn("match_probability", model.match_probability())
    pairs = warehouse.store(LEARNED, "person_match_pairs", scored_pairs)

    edges = pairs.filter(col("match_probability") >= threshold).selectExpr(
        "player_b AS node", "player_a AS parent"
    )
    components = graph.connected_components(edges).withColumnRenamed(
        "node", "player_id"
    )
    best_scores = (
        pairs.selectExpr(
            "explode(array(player_a, player_b)) AS player_id", "match_probability"
        )
        .groupBy("player_id")
        .agg(F.max("match_probability").alias("match_probability"))
    )
    return (
        accounts.join(components, "player_id", "left")
        .join(best_scores, "player_id", "left")
        .selectExpr(
            "player_id",
            "coalesce(component, player_id) AS person_id",
            "coalesce(size, 1) AS person_accounts",
            "match_probability",
        )
    )


def probabilistic_person_matching(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Assign each account a person id using probabilistic record linkage that tolerates typos and missing values."""
    return resolve_persons(Warehouse(spark, root), models.read_players(spark, data_dir))
