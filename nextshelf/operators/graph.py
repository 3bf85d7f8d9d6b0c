"""K-core filtering and connected components on the bipartite graph of users and books they read."""

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.draws import hash_bucket
from nextshelf.kernels.peeling import peel
from nextshelf.limits import GROUP_ROWS, task_count
from nextshelf.operators.interactions import ACTIVITY_THRESHOLD, distinct_pairs
from nextshelf.operators.joins import (
    broadcast_if_under_row_limit,
    repartition_by_group_id,
    lookup_join,
)
from nextshelf.operators.numbering import add_group_row_number
from nextshelf.sources.buckets import Bucketing
from nextshelf.sources.scratch import ScratchFolder, ScratchTable, materialize

logger = logging.getLogger(__name__)

MIN_BOOK_READERS = 5

# Interval, in steps, at which chains of nodes near the minimum degree are peeled within tasks.
STEPS_BEFORE_SHORTCUT = 6

# Exactly one of these columns is non-null in each node row.
NODE_COLUMNS = ("user_id", "book_id")


def dense_core(
    df: DataFrame,
    activity_threshold: int = ACTIVITY_THRESHOLD,
    min_readers: int = MIN_BOOK_READERS,
) -> DataFrame:
    """Return the k-core: the largest edge set whose users and books meet their minimum degrees.

    Each step removes nodes below the minimum and decrements only their neighbours' degrees. Edges
    are bucketed by each endpoint, so later steps, which remove few nodes, scan few edges.
    """
    edge_table = ScratchTable(distinct_pairs(df))
    edges = edge_table.rows
    edge_indexes = [_EdgeIndex(edge_table, key) for key in NODE_COLUMNS]
    min_degree = F.when(F.col("user_id").isNotNull(), activity_threshold + 1).otherwise(
        min_readers
    )
    is_below_min = F.col("degree") < min_degree
    degrees = edges.groupingSets([[key] for key in NODE_COLUMNS], *NODE_COLUMNS).agg(
        F.count("*").alias("degree")
    )
    nodes = ScratchTable(degrees, weak=F.count_if(is_below_min))
    step = 0

    while n_removed := nodes.measures["weak"]:
        step += 1
        logger.info(
            "step %d drops %d of %d readers and books", step, n_removed, nodes.count
        )
        removed = broadcast_if_under_row_limit(
            nodes.rows.filter(is_below_min), n_removed
        )
        decrements = [
            index.of(removed).drop(index.key).withColumn("loss", F.lit(1))
            for index in edge_indexes
        ]
        if step % STEPS_BEFORE_SHORTCUT == 0:
            candidates = nodes.rows.filter(
                F.col("degree") <= min_degree * 2.0 ** (step // STEPS_BEFORE_SHORTCUT)
            )
            decrements.append(_cascade_removals(edges, candidates, min_degree))
        updated_nodes = _decrement_degrees(nodes.rows.filter(~is_below_min), decrements)
        previous = nodes
        nodes = ScratchTable(updated_nodes, weak=F.count_if(is_below_min))
        previous.discard()

    for key, name in zip(NODE_COLUMNS, ("user_books", "book_users")):
        edges = lookup_join(
            edges, nodes.rows.select(key, F.col("degree").alias(name)), key
        )
    return edges


class _EdgeIndex:
    """Edges bucketed by user or book id for efficient lookup of a small set of nodes."""

    def __init__(self, edges: ScratchTable, key: str):
        self.key = key
        self._schema = edges.rows.schema
        self._path = edges.path
        self._bucketing = Bucketing.for_rows(
            edges.rows.sparkSession, [key], edges.count
        )
        if self._bucketing.n_buckets > 1:
            self._path = ScratchFolder(edges.rows.sparkSession).path
            self._bucketing.write(edges.rows, self._path)

    def of(self, nodes: DataFrame) -> DataFrame:
        node_ids = nodes.select(self.key).dropna()
        bucket_edges = self._bucketing.read(
            nodes.sparkSession, self._path, self._schema, node_ids
        )
        return lookup_join(bucket_edges, node_ids, self.key, "left_semi")


def _decrement_degrees(nodes: DataFrame, decrements: list[DataFrame]) -> DataFrame:
    """Subtract each node's total ``loss`` across ``decrements`` from its degree."""
    changes = nodes.withColumn("remains", F.lit(True))
    for df in decrements:
        deltas = df.withColumn("degree", -F.col("loss"))
        changes = changes.unionByName(deltas, allowMissingColumns=True)
    aggregates = F.sum("degree").alias("degree"), F.bool_or("remains").alias("remains")
    return (
        changes.groupBy(*NODE_COLUMNS)
        .agg(*aggregates)
        .filter("remains")
        .drop("remains")
    )


def _cascade_removals(
    edges: DataFrame, candidates: DataFrame, min_degree: Column
) -> DataFrame:
    """Return the peeled ``candidates``, each with a ``loss`` that puts it below ``min_degree``.

    Each connected component of candidates is peeled to convergence in one task, so a long chain
    does not take one step per edge. Components above the group row limit are peeled in chunks,
    which is safe because a removal found within a chunk also holds in the full graph.
    """
    for key in NODE_COLUMNS:
        slack = (F.col("degree") - min_degree).alias(f"{key}_spare")
        edges = lookup_join(edges, candidates.select(key, slack), key)
    subgraph = ScratchTable(edges)
    users, _ = connected_components(subgraph.rows)
    component_edges = lookup_join(
        subgraph.rows, users.select("user_id", "component"), "user_id"
    )
    limit = GROUP_ROWS.of(edges.sparkSession)
    n_buckets = max(task_count(edges.sparkSession), 2 * subgraph.count // limit)
    chunk_key = F.struct("component", F.ceil(F.col("place") / limit))
    bucketed = add_group_row_number(
        component_edges, "component", NODE_COLUMNS
    ).withColumn("lot", hash_bucket(chunk_key, n_buckets))

    def peel_bucket(bucket: pa.Table) -> pa.Table:
        sides = peel(
            [bucket[key] for key in NODE_COLUMNS],
            [bucket[f"{key}_spare"].to_numpy() for key in NODE_COLUMNS],
        )
        removed = (
            pa.table({key: ids, "loss": slack + 1})
            for key, (ids, slack) in zip(NODE_COLUMNS, sides)
        )
        return pa.concat_tables(removed, promote_options="default")

    schema = candidates.select(
        *NODE_COLUMNS, F.col("degree").alias("loss")
    ).schema.simpleString()
    return (
        repartition_by_group_id(bucketed, "lot", n_buckets)
        .groupBy("lot")
        .applyInArrow(peel_bucket, schema)
    )


def connected_components(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return users and books with their ``component`` (minimum user id) and its node counts.

    Each book is reduced to edges from its users to its minimum user id, so the algorithm runs on
    a user-only graph.
    """
    edges = df.select("user_id", "book_id").dropna()
    min_users = materialize(edges.groupBy("book_id").agg(F.min("user_id").alias("low")))
    user_pairs = lookup_join(edges, min_users, "book_id").select(
        F.col("user_id").alias("high"), "low"
    )
    user_edges = materialize(user_pairs.distinct())
    stars = contract_to_stars(user_edges.filter(F.col("high") != F.col("low")))

    component = F.coalesce("low", "high").alias("component")
    user_roots = user_edges.select("high").distinct().join(stars, "high", "left")
    users = user_roots.select(F.col("high").alias("user_id"), component)
    book_roots = lookup_join(
        min_users.withColumnRenamed("low", "high"), stars, "high", "left"
    )
    books = book_roots.select("book_id", component)
    sizes = (
        users.unionByName(books, allowMissingColumns=True)
        .groupBy("component")
        .agg(F.count("user_id").alias("n_users"), F.count("book_id").alias("n_books"))
    )
    return lookup_join(users, sizes, "component"), lookup_join(
        books, sizes, "component"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``high > low`` edges until each node points to the minimum node of its component.

    Alternating small-star and large-star steps (Kiveris et al., 2014) converge on long chains in a
    logarithmic number of passes. Each step is a min aggregation and a join, so the neighbours of
    high-degree nodes are never collected.
    """
    table = None
    while table is None or not _is_star_forest(edges):
        previous = table
        table = ScratchTable(_large_star(_small_star(edges)))
        if previous:
            previous.discard()
        edges = table.rows
    return edges


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key, "lowest")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.select(high, "lowest").toDF("high", "low").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("n_links")
    )
    return nodes.filter((F.col("end") == 0) & (F.col("n_links") > 1)).isEmpty()
