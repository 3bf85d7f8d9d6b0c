"""Block nested loop join between queries and a catalogue that is too large to broadcast.

Queries are split into partitions (*lanes*) and items into stored *shards*, each serialized as one
row. Their cross join needs no further shuffle: a task buffers one query partition and streams the
shards. To bound each task's input, the shards of a very large catalogue are grouped into *sections*.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.draws import hash_bucket
from nextshelf.functions.vectors import squared_norm
from nextshelf.kernels.arrays import (
    serialize_batches,
    group_row_indices,
    iter_slices,
    deserialize_table,
)
from nextshelf.limits import SECTION_VECTORS, TILE_PAIRS, TILE_VECTORS
from nextshelf.operators.joins import disable_broadcast
from nextshelf.sources.scratch import ScratchFolder, ScratchTable

# A partition with fewer queries does not justify another scan of the shards, even if cores are idle.
MIN_LANE_QUERIES = 256

SHARD_COLUMNS = "items binary, section int, tier int"

QueryProcessor = Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.RecordBatch]]


class Shards:
    """Stores the ``n_items`` rows of ``items`` in shards of about ``TILE_VECTORS`` rows.

    Items are hashed to sections and range-partitioned into shards by descending norm. If a ``place``
    column gives each item a position in ``[0, n_items)``, items with nearby positions share a shard
    instead. Spark does not guarantee file read order, so shards are grouped into *tiers* of doubling
    size, which are read sequentially. This ordering is an optimization and never affects results.
    """

    def __init__(self, items: DataFrame, n_items: int):
        spark = items.sparkSession
        self.n_items = n_items
        self.n_sections = math.ceil(n_items / SECTION_VECTORS.of(spark))
        shards_per_section = math.ceil(
            n_items / self.n_sections / TILE_VECTORS.of(spark)
        )
        partition_items = (
            self._by_place if "place" in items.columns else self._by_length
        )
        n_tiers = shards_per_section.bit_length()
        path = ScratchFolder(spark).path
        tier = F.least(F.log2(F.col("turn") + 1), F.lit(n_tiers - 1)).cast("int")
        partitioned = (
            partition_items(items, shards_per_section)
            .withColumn("tier", tier)
            .drop("turn")
        )
        partitioned.mapInArrow(_pack_shards, SHARD_COLUMNS).write.parquet(
            path, partitionBy=["section", "tier"]
        )
        stored = spark.read.schema(SHARD_COLUMNS).parquet(path)
        tiers = (stored.filter(F.col("tier") == tier_id) for tier_id in range(n_tiers))
        self._packed = reduce(DataFrame.union, tiers)

    def sweep(
        self,
        queries: ScratchTable,
        process_queries: QueryProcessor,
        schema: str,
        results_per_query: int,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``process_queries`` on each partition of ``queries`` with each section's shards.

        Pairs ``(query, item)`` in ``seen`` are routed to their item's section as an array column.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles = (tile for batch in batches for tile in iter_slices(batch, 1))
            if (first := next(tiles, None)) is not None:
                shards = (
                    deserialize_table(tile["items"][0])
                    for tile in chain([first], tiles)
                )
                yield from process_queries(
                    deserialize_table(first["queries"][0]), shards
                )

        def scan_section(section: int) -> DataFrame:
            shards = (
                self._packed.filter(F.col("section") == section)
                .select("items")
                .coalesce(1)
            )
            # This join buffers its right side in the task and streams its left side.
            tiles = shards.crossJoin(
                packed_queries[section].hint("shuffle_replicate_nl")
            )
            return tiles.mapInArrow(process_partition, schema)

        n_lanes = _query_partition_count(queries, results_per_query)
        sections = range(self.n_sections)
        if seen is None:
            packed_queries = [_lanes(queries.rows, n_lanes)] * self.n_sections
        else:
            packed_queries = [
                _lanes(self._with_seen(queries.rows, seen, n), n_lanes)
                for n in sections
            ]
        return reduce(DataFrame.union, map(scan_section, sections))

    def _by_place(self, items: DataFrame, shards_per_section: int) -> DataFrame:
        """Partition items by ``place``, one shard per partition.

        Adds ``section`` and ``turn``, the shard's zero-based index within that section.
        """
        n_shards = self.n_sections * shards_per_section
        shard = F.col("shard")
        sharded = items.withColumn(
            "shard", (F.col("place") / self.n_items * n_shards).cast("int")
        )
        shard_columns = {
            "section": shard % self.n_sections,
            "turn": F.floor(shard / self.n_sections),
        }
        return (
            sharded.repartitionById(n_shards, shard)
            .withColumns(shard_columns)
            .drop("place", "shard")
        )

    def _by_length(self, items: DataFrame, shards_per_section: int) -> DataFrame:
        """Range-partition items by section and descending norm.

        Adds the same columns as ``_by_place``, but a partition may span a section boundary.
        """
        partitioned = items.withColumn(
            "section", hash_bucket("item", self.n_sections)
        ).repartitionByRange(
            self.n_sections * shards_per_section,
            "section",
            squared_norm("vector").desc(),
            "item",
        )
        shard_index = F.spark_partition_id() - F.col("section") * shards_per_section
        return partitioned.withColumn("turn", F.greatest(shard_index, F.lit(0)))

    def _with_seen(
        self, queries: DataFrame, seen: DataFrame, section: int
    ) -> DataFrame:
        seen_in_section = seen.filter(hash_bucket("item", self.n_sections) == section)
        seen_by_query = seen_in_section.groupBy("query").agg(
            F.collect_set("item").alias("seen")
        )
        return queries.join(disable_broadcast(seen_by_query), "query", "left")


def _query_partition_count(queries: ScratchTable, results_per_query: int) -> int:
    """Return the number of query partitions, each as large as task memory allows.

    The count is rounded up to a multiple of the core count when there are enough queries.
    """
    spark = queries.rows.sparkSession
    max_size = max(
        1, min(TILE_VECTORS.of(spark), TILE_PAIRS.of(spark) // (4 * results_per_query))
    )
    min_partitions = math.ceil(queries.count / max_size)
    cores = spark.sparkContext.defaultParallelism
    target_partitions = min(
        cores * math.ceil(min_partitions / cores), queries.count // MIN_LANE_QUERIES
    )
    return max(1, min_partitions, target_partitions)


def _lanes(queries: DataFrame, n_lanes: int) -> DataFrame:
    """Repartition ``queries`` and pack each partition into one row, so a task never holds two."""
    return queries.repartition(n_lanes).mapInArrow(
        _pack_query_partition, "queries binary"
    )


def _pack_query_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        yield pa.record_batch({"queries": serialize_batches(batch_list)})


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        combined = pa.concat_batches(batch_list)
        for shard in map(combined.take, group_row_indices(combined["section"])):
            partition_values = {name: shard[name][:1] for name in ("section", "tier")}
            yield pa.record_batch(
                {
                    "items": serialize_batches(
                        [shard.drop_columns(list(partition_values))]
                    ),
                    **partition_values,
                }
            )
