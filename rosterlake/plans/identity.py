"""Identity resolution: detect people with multiple accounts, which deduplication by id misses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    lit,
    sort_array,
    when,
)

from rosterlake.functions.text import (
    document_key,
    email_key,
    folded,
    is_blank,
    phone_key,
)
from rosterlake.operators import graph
from rosterlake.operators.sequences import (
    Ordering,
    PreviousValue,
    PrecedingSum,
    apply_per_sequence,
    scan,
)
from rosterlake.operators.similarity import find_similar_pairs
from rosterlake.operators.skew import with_group_aggregates
from rosterlake.plans import models
from rosterlake.sources.inputs import read_input
from rosterlake.sources.scratch import materialize


def _with_document_key(staging: DataFrame) -> DataFrame:
    return (
        models.filter_identified_players(staging)
        .withColumn("document", document_key("national_id"))
        .filter("document IS NOT NULL")
    )


def _document_counts() -> dict[str, Column]:
    return {
        "players": F.count("*"),
        "open_players": count_if(col("regulatory_status") == models.OPEN),
    }


def find_shared_documents(staging: DataFrame) -> DataFrame:
    """Return one row per identity document shared by multiple players, with an array of their ids.

    The array must fit in a single row; ``find_shared_document_holders`` returns the same data without that limit.
    """
    player_ids = sort_array(collect_list("player_id")).alias("player_ids")
    counts = (count.alias(name) for name, count in _document_counts().items())
    return (
        _with_document_key(staging)
        .groupBy("document")
        .agg(*counts, player_ids)
        .filter("players > 1")
    )


def find_shared_document_holders(staging: DataFrame) -> DataFrame:
    """Return one row per player who shares an identity document, with no limit on holders per document."""
    holders = materialize(
        _with_document_key(staging).select("document", "player_id", "regulatory_status")
    )
    return with_group_aggregates(holders, "document", **_document_counts()).filter(
        "players > 1"
    )


def find_sign_ups_after_block(loads: DataFrame) -> DataFrame:
    """Return accounts created after another account with the same document was first loaded as blocked.

    Each document's sign-up and block events are scanned once in time order, which avoids a self-join of its holders.
    """
    first_blocks = (
        loads.filter(col("regulatory_status") == models.BLOCKED)
        .groupBy(col("id").alias("player_id"))
        .agg(F.min("_loaded_at").alias("own_block"))
    )
    columns = ["player_id", "document", "created_date", "regulatory_status"]
    players = _with_document_key(models.build_current_players(loads)).select(*columns)
    accounts = materialize(players.join(first_blocks, "player_id", "left"))
    events = accounts.selectExpr(
        "*", "stack(2, created_date, false, own_block, true) AS (time, is_block)"
    )
    is_block = col("is_block")
    block_event = expr("struct(player_id AS blocked_player_id, time AS blocked_at)")

    def with_prior_blocks(events: DataFrame, ordering: Ordering) -> DataFrame:
        with_counts = scan(
            events, ordering, blocks_before=PrecedingSum(is_block.cast("int"))
        )
        first, second = (
            PreviousValue(when(is_block & (col("blocks_before") == index), block_event))
            for index in (0, 1)
        )
        return scan(with_counts, ordering, first=first, second=second)

    # Sign-ups sort first on timestamp ties, because a block must be strictly earlier to count.
    # A player's own block is excluded; if it is the earliest, report the second block instead.
    return (
        apply_per_sequence(
            events.filter("time IS NOT NULL"),
            "document",
            ["time", "is_block", "player_id"],
            with_prior_blocks,
        )
        .withColumn(
            "blocked_accounts",
            expr("blocks_before - int((own_block < created_date) IS TRUE)"),
        )
        .filter(~is_block & (col("blocked_accounts") > 0))
        .withColumn(
            "earliest", expr("if(first.blocked_player_id = player_id, second, first)")
        )
        .select(*columns, "blocked_accounts", "earliest.*")
    )


def find_similar_names(staging: DataFrame) -> DataFrame:
    """Return all player pairs with the same birth date and full names within an edit distance of 2."""
    named_players = models.filter_identified_players(staging).filter(
        ~is_blank("first_name") & ~is_blank("last_name")
    )
    full_name = concat_ws(" ", folded("first_name"), folded("last_name"))
    pairs = find_similar_pairs(
        named_players.withColumn("name", full_name), "player_id", "name", ["birth_date"]
    )
    return pairs.withColumnsRenamed({"key_a": "player_a", "key_b": "player_b"})


def _build_identity_tokens(staging: DataFrame) -> DataFrame:
    """Return each player's id as ``member``, with ``status_code`` and the ``tokens`` used to link accounts."""
    match_keys = {
        "d": document_key("national_id"),
        "p": phone_key("phone"),
        "e": email_key(col("email")),
    }
    tokens = array(
        *(concat(lit(prefix), key) for prefix, key in match_keys.items())
    ).alias("tokens")
    return materialize(
        models.filter_identified_players(staging).select(
            col("player_id").alias("member"), "status_code", tokens
        )
    )


def _explode_tokens(players: DataFrame) -> DataFrame:
    return players.selectExpr("member", "explode(tokens) AS token").filter(
        "token IS NOT NULL"
    )


def group_linked_accounts(staging: DataFrame) -> DataFrame:
    """Assign each player to a connected component of accounts linked by shared documents, phones or emails."""
    players = _build_identity_tokens(staging)
    components = graph.connected_components(
        graph.build_star_edges(_explode_tokens(players))
    )
    return players.join(components, col("member") == col("node"), "left").selectExpr(
        "member AS player_id",
        "coalesce(component, member) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def compute_distances_to_blocked(staging: DataFrame) -> DataFrame:
    """Return the nearest blocked player and its distance in hops for each player linked to a blocked account."""
    players = _build_identity_tokens(staging)
    blocked = players.filter(
        col("status_code") == models.STATUSES.codes[models.BLOCKED]
    )
    nearest = graph.find_nearest_sources(_explode_tokens(players), blocked)
    return nearest.selectExpr(
        "member AS player_id", "hops", "source AS nearest_blocked_id"
    )


def shared_identity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identity documents registered to more than one account."""
    return find_shared_documents(models.read_players(spark, data_dir))


def shared_document_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts that share an identity document, one per row, for documents with any number of holders."""
    return find_shared_document_holders(models.read_players(spark, data_dir))


def reregistration_after_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts opened with the identity document of a previously blocked account."""
    return find_sign_ups_after_block(read_input(spark, data_dir, "player_raw"))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with the same birth date and a fuzzy name match."""
    return find_similar_names(models.read_players(spark, data_dir))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared documents, phones or emails."""
    return group_linked_accounts(models.read_players(spark, data_dir))


def hops_to_blocked_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize accounts for review by their distance to a blocked account in the identity graph."""
    return compute_distances_to_blocked(models.read_players(spark, data_dir))
