"""Exact and approximate top-k search.

A catalogue within the broadcast limit is broadcast and scanned in each query partition. A larger
one is stored in shards and streamed against the queries, which avoids shuffling vectors per tile.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.vectors import is_zero
from nextshelf.kernels.merging import merge_top_k
from nextshelf.kernels.scoring import ItemBlock
from nextshelf.kernels.sweeping import best_in_cells, best_in_shards
from nextshelf.limits import require_positive_int
from nextshelf.model import Vectors
from nextshelf.operators.joins import lookup_join, disable_broadcast, repartition_evenly
from nextshelf.operators.search.catalogue import broadcast_if_small, scan_catalogue
from nextshelf.operators.search.index import CellIndex
from nextshelf.operators.search.tiles import Shards
from nextshelf.operators.vectors import filter_known_ids
from nextshelf.sources.scratch import ScratchTable, materialize

# Each section returns its expected share of a query's top k, plus this many standard deviations.
SPARE_DEVIATIONS = 6
# A query's flags for this many cells use about as much memory as one entry in its result list.
CELLS_PER_RESULT = 256


class ExactSearch:
    """Exact top-k search over items that are broadcast or sharded once and reused across searches.

    If ``tag`` names an item column, its values are returned in a ``tags`` array alongside the ids.
    """

    def __init__(self, items: Vectors, tag: str | None = None):
        items = items.counted()
        columns = {"item": items.key, "vector": "features"} | (
            {"tag": tag} if tag else {}
        )
        self._key = items.key
        self._offered = items.table.select(*columns.values()).toDF(*columns)
        self.catalogue = broadcast_if_small(self._offered, items.most_rows, items.rank)
        self.stored = None if self.catalogue else Shards(self._offered, items.most_rows)

    def top_k(
        self, queries: Vectors, k: int, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` items per query, excluding the query-item pairs in ``seen``."""
        require_positive_int(k, "k")
        queries_df = queries.named("vector", "query")
        if seen is not None:
            seen = seen.select(queries.key, self._key)
            # The later join drops unknown query ids anyway, so prefiltering is not worth a shuffle.
            seen = (filter_known_ids(queries, seen) if queries.is_small else seen).toDF(
                "query", "item"
            )
        if self.catalogue is None:
            return _search_shards(queries_df, self._offered, self.stored, k, seen)
        return _search_broadcast(queries_df, self._offered, self.catalogue, k, seen)


def exact_top_k(
    queries: Vectors, items: Vectors, k: int, seen: DataFrame | None = None
) -> DataFrame:
    """Run a one-off exact top-k search over ``items``."""
    return ExactSearch(items).top_k(queries, k, seen)


def approximate_top_k(
    queries: Vectors, index: CellIndex, k: int, probes: int | None = None
) -> DataFrame:
    """Return each query's top ``k`` items from its ``probes`` nearest cells, with exact scores.

    More cells are probed if those contain fewer than ``k`` items. Without ``probes``, each query
    probes the cells expected to contain nearly all of its top items, regardless of other queries.
    """
    require_positive_int(k, "k")
    if probes is not None:
        require_positive_int(probes, "probes")
    queries_df = queries.named("vector", "query")
    if index.catalogue is None:
        return _search_cells(queries_df, index, k, probes)
    cell_map = index.cell_map
    schema = _result_schema(queries_df, index.postings)

    def search_batch(block: ItemBlock, batch: pa.RecordBatch):
        return block.best_nearby(batch, k, cell_map, probes)

    return scan_catalogue(queries_df, index.catalogue, search_batch, schema)


def ranked(
    results_df: DataFrame, query: str, item: str, score: str = "score"
) -> DataFrame:
    """Explode search results to one row per item, with the given names and a 1-based ``rank``."""
    return results_df.select("query", "scores", F.posexplode("items")).select(
        F.col("query").alias(query),
        (F.col("pos") + 1).alias("rank"),
        F.col("col").alias(item),
        F.col("scores")[F.col("pos")].alias(score),
    )


def _result_schema(queries_df: DataFrame, items_df: DataFrame) -> str:
    query_type = dict(queries_df.dtypes)["query"]
    dtypes = dict(items_df.dtypes)
    tags_field = f", tags array<{dtypes['tag']}>" if "tag" in dtypes else ""
    return f"query {query_type}, items array<{dtypes['item']}>, scores array<double>{tags_field}"


def _search_broadcast(
    queries_df: DataFrame,
    items_df: DataFrame,
    catalogue: Broadcast,
    k: int,
    seen: DataFrame | None,
) -> DataFrame:
    """Search ``items_df``, which is within the size limit and is broadcast as ``catalogue``."""
    if seen is not None:
        # Filter to catalogue items so that the broadcast limit also bounds each query's seen set.
        known_seen_df = lookup_join(seen, F.broadcast(items_df), "item", "left_semi")
        seen_sets_df = known_seen_df.groupBy("query").agg(
            F.collect_set("item").alias("seen")
        )
        queries_df = queries_df.join(disable_broadcast(seen_sets_df), "query", "left")
    schema = _result_schema(queries_df, items_df)
    return scan_catalogue(
        queries_df, catalogue, lambda block, batch: block.best(batch, k), schema
    )


def _search_shards(
    queries_df: DataFrame,
    items_df: DataFrame,
    shards: Shards,
    k: int,
    seen: DataFrame | None,
) -> DataFrame:
    """Search each section of a sharded catalogue and merge the results into an exact top ``k``.

    Items are randomly partitioned into sections, so each returns only slightly more than its
    expected share of a query's top ``k``. A query is retried with ``k`` results per section only if
    the last entry of a truncated list outranks its ``k``-th result. Retries are rare and keep the
    result exact.
    """
    queries = ScratchTable(queries_df)
    schema = _result_schema(queries_df, items_df)
    if seen is not None:
        # Filter to catalogue items so that the section size bounds each query's seen set.
        seen = lookup_join(seen, items_df.select("item"), "item", "left_semi")
        seen = seen if shards.n_sections == 1 else materialize(seen)

    def search_sections(query_table: ScratchTable, limit: int) -> DataFrame:
        return shards.sweep(
            query_table, partial(best_in_shards, k=limit), schema, limit, seen
        )

    if shards.n_sections == 1:
        return search_sections(queries, k)
    mean_hits = k / shards.n_sections
    section_k = min(
        k, math.ceil(mean_hits + SPARE_DEVIATIONS * (math.sqrt(mean_hits) + 1))
    )
    if section_k == k:
        return _merged(search_sections(queries, k), k)

    def sort_key_at(position: int) -> Column:
        score = F.coalesce(F.get("scores", position), F.lit(-math.inf))
        return F.struct((-score).alias("lag"), F.get("items", position).alias("item"))

    partial_df = materialize(search_sections(queries, section_k))
    results_df = materialize(_merged(partial_df, k))
    cutoffs_df = partial_df.groupBy("query").agg(
        F.min(sort_key_at(section_k - 1)).alias("cut")
    )
    bounds_df = results_df.select("query", sort_key_at(k - 1).alias("end")).join(
        cutoffs_df, "query"
    )
    retry_df = bounds_df.filter(F.col("cut") < F.col("end"))
    retries = ScratchTable(queries.rows.join(retry_df, "query", "left_semi"))
    if not retries.count:
        return results_df
    return results_df.join(retries.rows, "query", "left_anti").union(
        _merged(search_sections(retries, k), k)
    )


def _search_cells(
    queries_df: DataFrame, index: CellIndex, k: int, probes: int | None
) -> DataFrame:
    """Search each query's probed cells, pruning those whose score bound is below its threshold."""
    queries_df = materialize(queries_df)
    shards = index.shards()
    results_df = shards.sweep(
        ScratchTable(queries_df.filter(~is_zero("vector"))),
        partial(best_in_cells, k=k, cells=index.cell_map, probes=probes),
        _result_schema(queries_df, index.postings),
        k + index.n_cells // CELLS_PER_RESULT,
    )
    results_df = results_df if shards.n_sections == 1 else _merged(results_df, k)
    return results_df.union(_top_k_for_zero_queries(queries_df, index, k))


def _top_k_for_zero_queries(
    queries_df: DataFrame, index: CellIndex, k: int
) -> DataFrame:
    """Return the ``k`` lowest item ids for zero-vector queries, for which all scores tie."""
    lowest_ids_df = (
        index.postings.orderBy("item")
        .limit(k)
        .agg(F.sort_array(F.collect_list("item")))
    )
    results_df = queries_df.filter(is_zero("vector")).select(
        "query", lowest_ids_df.scalar().alias("items")
    )
    return results_df.withColumn("scores", F.array_repeat(F.lit(0.0), F.size("items")))


def _merged(partial_df: DataFrame, k: int) -> DataFrame:
    sorted_df = repartition_evenly(partial_df, "query").sortWithinPartitions("query")
    return sorted_df.mapInArrow(
        lambda batches: merge_top_k(batches, k), partial_df.schema
    )
