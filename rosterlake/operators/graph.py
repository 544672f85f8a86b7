"""Graph algorithms over members linked by shared tokens, such as accounts with the same phone number.

A token shared by n members produces n-1 edges to its smallest member instead of all pairs. Each iteration is
materialized to shared storage, which truncates lineage and limits the cost of a lost executor to that iteration.
Functions that run in Python workers are nested so they are serialized by value and executors do not need this package.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, xxhash64

from rosterlake.operators.skew import join_lookup, with_group_aggregates
from rosterlake.sources.scratch import materialize_with_cleanup, materialize, release

# Number of Arrow batches (10,000 edges each by default) that a task contracts at a time.
_BATCHES_PER_CONTRACTION = 200

# Components above this size are searched with joins instead of within one task, initially for FIRST_HOPS hops.
MAX_MEMBERS_PER_TASK = 50_000
FIRST_HOPS = 4


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Convert memberships (``member``, ``token``) to star edges (``node``, ``parent``) with the same connectivity."""
    with_parent = with_group_aggregates(memberships, "token", parent=F.min("member"))
    return with_parent.where("member != parent").select(
        col("member").alias("node"), "parent"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of ``edges`` (``node``, ``parent``).

    Returns each ``node``, its ``component`` (identified by its smallest node) and the component's ``size``.
    """
    forest = build_star_forest(edges)
    roots = forest.select("parent").distinct().select("parent", "parent")
    return with_group_aggregates(
        forest.union(roots).toDF("node", "component"), "component", size=F.count("*")
    )


def build_star_forest(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root ``node`` to its ``parent``, the smallest node in its component.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), whose
    iteration count grows with the logarithm of component size, not with diameter. The small-star step is extended
    to contract all edges within a partition, which eliminates most iterations.
    """
    forest = materialize(_contract_partitions(edges))
    while not _is_star_forest(forest):
        previous_forest, forest = forest, materialize_with_cleanup(
            lambda: _contract_partitions(_large_star(forest))
        )
        release(previous_forest)
    return forest


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest neighbour. Edges point from larger to smaller nodes."""
    grandparents = materialize(
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "_grandparent")
    )
    joined = join_lookup(edges, grandparents, "parent", "left")
    return joined.select("node", coalesce("_grandparent", "parent").alias("parent"))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, each rooted at the smallest node of its local component."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
            table = pa.Table.from_batches(chunk)
            nodes = pc.unique(
                pa.chunked_array(table["node"].chunks + table["parent"].chunks)
            ).sort()
            left, right = (
                pc.index_in(table[endpoint], nodes).to_numpy()
                for endpoint in ("node", "parent")
            )
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root[root] != root).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(leaves), "parent": nodes.take(root[leaves])}
            )

    # Convergence requires all of a node's edges in one partition. This causes little skew, since a node has few
    # parents however many children it has.
    pairs = edges.select("node", "parent")
    return pairs.repartition("node").mapInArrow(contract, pairs.schema.toNullable())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, 1 AS leaf), (parent AS id, 0 AS leaf)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("leaf").alias("leaf"), F.count("*").alias("edges")
    )
    return degrees.where("leaf = 1 AND edges > 1").isEmpty()


def find_nearest_sources(
    memberships: DataFrame,
    sources: DataFrame,
    max_members_per_task: int = MAX_MEMBERS_PER_TASK,
) -> DataFrame:
    """Return the nearest ``source`` (smallest on ties) and its distance in ``hops`` for each reachable ``member``.

    Join-based breadth-first search (BFS) needs Spark jobs for every hop, so the graph is first split into components.
    Small components of any diameter are searched together in one pass, and only large ones are searched hop by hop.
    Their unvisited remainder is split again after 4 hops, then after 8 more, and so on, to eliminate long tails.
    Both inputs are read several times and should be materialized.
    """
    frontier = sources.select(
        "member", lit(0).alias("hops"), col("member").alias("source")
    )
    results, hop_offset = [frontier], 0
    for reach in (FIRST_HOPS * 2**iteration for iteration in count()):
        is_small, row_counts = col("size") <= max_members_per_task, Observation()
        linked = materialize_with_cleanup(
            lambda: memberships.join(
                connected_components(build_star_edges(memberships)),
                col("member") == col("node"),
            )
            .join(frontier.drop("hops"), "member", "left")
            .observe(
                row_counts,
                count_if(is_small).alias("small"),
                count_if(~is_small).alias("large"),
            )
        )
        total_hops = {"hops": col("hops") + hop_offset}
        if row_counts.get["small"]:
            paths = _search_in_tasks(
                linked.where(is_small),
                math.ceil(row_counts.get["small"] / max_members_per_task),
            )
            results.append(paths.withColumns(total_hops))
        if not row_counts.get["large"]:
            break
        reached = materialize_with_cleanup(
            partial(_search_by_joins, linked.where(~is_small), reach)
        )
        results.append(reached.withColumns(total_hops))
        frontier, visited = reached.where(col("hops") == reach), reached.where(
            col("hops") < reach
        )
        if frontier.isEmpty():
            break
        remaining = linked.where(~is_small & col("source").isNull()).join(
            visited, "member", "left_anti"
        )
        memberships, hop_offset = (
            materialize(remaining.select("member", "token")),
            hop_offset + reach,
        )
    return reduce(DataFrame.unionByName, results)


def _search_in_tasks(linked: DataFrame, n_buckets: int) -> DataFrame:
    """Run an in-memory BFS on each bucket of whole components.

    Members with a ``source`` seed the search and are excluded from the result.
    """

    def run_bfs(pdf: pd.DataFrame) -> pd.DataFrame:
        member_codes, members = pd.factorize(pdf["member"])
        token_codes, tokens = pd.factorize(pdf["token"])
        source_codes, sources = pd.factorize(pdf["source"], sort=True)
        no_source = len(sources)
        nearest = np.full(len(members), no_source)
        hops = np.zeros(len(members), dtype="int32")
        nearest[member_codes[source_codes >= 0]] = source_codes[source_codes >= 0]
        for hop in count(1):
            token_sources = np.full(len(tokens), no_source)
            np.minimum.at(token_sources, token_codes, nearest[member_codes])
            is_unvisited = nearest[member_codes] == no_source
            member_codes = member_codes[is_unvisited]
            token_codes = token_codes[is_unvisited]
            is_reached = token_sources[token_codes] < no_source
            if not is_reached.any():
                break
            np.minimum.at(
                nearest,
                member_codes[is_reached],
                token_sources[token_codes[is_reached]],
            )
            hops[member_codes[is_reached]] = hop
        visited = np.flatnonzero(hops)
        return pd.DataFrame(
            {
                "member": members[visited],
                "hops": hops[visited],
                "source": sources[nearest[visited]],
            }
        )

    schema = linked.select("member", lit(0).alias("hops"), "source").schema
    bucketed = linked.select(
        "member",
        "token",
        "source",
        pmod(xxhash64("component"), n_buckets).alias("bucket"),
    )
    return bucketed.groupBy("bucket").applyInPandas(run_bfs, schema)


def _search_by_joins(linked: DataFrame, reach: int) -> DataFrame:
    """Run a join-based BFS from the members with a ``source``, returning those 1 to ``reach`` hops away."""
    memberships = linked.select("member", "token")
    frontier = linked.where("source IS NOT NULL").select("member", "source").distinct()
    previous = frontier
    min_source = F.min("source").alias("source")
    levels = []
    for hops in range(1, reach + 1):
        token_sources = materialize(
            memberships.join(frontier, "member").groupBy("token").agg(min_source)
        )
        neighbours = (
            join_lookup(memberships, token_sources, "token", "inner")
            .groupBy("member")
            .agg(min_source)
        )
        # The graph is undirected, so any already visited neighbour of the frontier is in the last two levels.
        previous, frontier = frontier, materialize(
            neighbours.join(frontier.union(previous), "member", "left_anti")
        )
        release(token_sources)
        levels.append(frontier.withColumn("hops", lit(hops)))
        if frontier.isEmpty():
            break
    return reduce(DataFrame.union, levels)
