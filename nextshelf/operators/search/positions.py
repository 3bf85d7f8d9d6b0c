"""Compute the rank of given items within the full catalogue for each query."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.kernels.arrays import list_lengths, iter_slices, to_lists
from nextshelf.kernels.placing import count_ranked_ahead, with_target
from nextshelf.kernels.scoring import ItemBlock
from nextshelf.model import Vectors
from nextshelf.operators.joins import repartition_evenly
from nextshelf.operators.search.catalogue import scan_catalogue
from nextshelf.operators.search.tiles import Shards
from nextshelf.operators.search.top_k import ExactSearch
from nextshelf.sources.scratch import ScratchTable

# Maximum number of a query's items sent to a query partition in one chunk.
CHUNK_ITEMS = 256
CHUNKS_PER_STEP = 512


def rank_in_catalogue(pairs: DataFrame, items: Vectors) -> DataFrame:
    """Rank distinct rows ``(query, vector, item, item_vector, score)`` among all ``items``.

    Returns ``(query, item, score, n_ahead, n_items)``. The rank is expressed as a count of
    higher-ranked items, so it can be summed across the shards of a large catalogue.
    """
    search = ExactSearch(items)
    if search.catalogue is None:
        return _count_in_tiles(pairs, search.stored)

    def count_ahead(
        block: ItemBlock, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        n_ahead = pa.array(count_ranked_ahead(block, with_target(batch)))
        yield batch.select(["query", "item", "score"]).append_column("n_ahead", n_ahead)

    types = dict(pairs.dtypes)
    schema = (
        f"query {types['query']}, item {types['item']}, score double, n_ahead bigint"
    )
    counts = scan_catalogue(pairs, search.catalogue, count_ahead, schema)
    return counts.withColumn("n_items", F.lit(search.catalogue.value.num_rows))


def _count_in_tiles(pairs: DataFrame, catalogue: Shards) -> DataFrame:
    def count_ahead(
        query_partition: pa.Table, shards: Iterator[pa.Table]
    ) -> list[pa.RecordBatch]:
        n_ahead = 0
        for block in map(ItemBlock, shards):
            batches = iter_slices(query_partition, CHUNKS_PER_STEP)
            n_ahead += np.concatenate(
                [count_ranked_ahead(block, _flatten_chunks(batch)) for batch in batches]
            )
        counts = to_lists(n_ahead, list_lengths(query_partition["items"]))
        return (
            query_partition.select(chunk_keys)
            .append_column("ahead", counts)
            .to_batches()
        )

    types = dict(pairs.dtypes)
    chunk_keys = ["query", "first_item"]
    key_schema = f"query {types['query']}, first_item {types['item']}"
    value_schema = (
        f"vector {types['vector']}, items array<{types['item']}>, targets array<double>"
    )
    # Adaptive query execution splits skewed partitions when a query has very many rows.
    by_query = pairs.hint("rebalance", "query").sortWithinPartitions("query")
    chunks = ScratchTable(
        by_query.mapInArrow(_chunk_by_query, f"{key_schema}, {value_schema}")
    )

    schema = f"{key_schema}, ahead array<bigint>"
    partial_counts = catalogue.sweep(chunks, count_ahead, schema, CHUNK_ITEMS)
    totals = (
        repartition_evenly(partial_counts, *chunk_keys)
        .select(*chunk_keys, F.posexplode("ahead"))
        .groupBy(*chunk_keys, "pos")
        .agg(F.sum("col").alias("n_ahead"))
    )
    target_items = chunks.rows.select(
        *chunk_keys, F.posexplode(F.arrays_zip("items", "targets"))
    )
    return target_items.join(totals, [*chunk_keys, "pos"]).select(
        "query",
        F.col("col.items").alias("item"),
        F.col("col.targets").alias("score"),
        "n_ahead",
        F.lit(catalogue.n_items).alias("n_items"),
    )


def _chunk_by_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows with the same query into chunks of ``items`` and their ``targets``."""
    for batch in map(with_target, batches):
        query_codes = batch["query"].dictionary_encode().indices.to_numpy()
        is_chunk_start = np.diff(query_codes, prepend=-1) != 0
        is_chunk_start[::CHUNK_ITEMS] = True
        first_rows, sizes = batch.filter(is_chunk_start), np.diff(
            np.flatnonzero(np.r_[is_chunk_start, True])
        )
        list_columns = (to_lists(batch[name], sizes) for name in ("item", "target"))
        columns = [
            first_rows["query"],
            first_rows["item"],
            first_rows["vector"],
            *list_columns,
        ]
        yield pa.record_batch(
            columns, ["query", "first_item", "vector", "items", "targets"]
        )


def _flatten_chunks(chunks: pa.Table) -> pa.Table:
    rows = chunks.select(["query", "vector"]).take(
        pc.list_parent_indices(chunks["items"])
    )
    rows = rows.append_column("item", pc.list_flatten(chunks["items"]))
    return rows.append_column("target", pc.list_flatten(chunks["targets"]))
