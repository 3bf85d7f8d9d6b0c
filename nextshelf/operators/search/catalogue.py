"""Broadcast-based search for catalogues that fit within the broadcast size limit."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from nextshelf.kernels.scoring import ItemBlock
from nextshelf.limits import max_broadcast_vectors
from nextshelf.operators.joins import repartition_evenly
from nextshelf.sources.scratch import broadcast


def broadcast_if_small(items: DataFrame, max_rows: int, rank: int) -> Broadcast | None:
    """Broadcast ``items``, or return None if its row count bound ``max_rows`` exceeds the limit."""
    spark = items.sparkSession
    if max_rows > max_broadcast_vectors(spark, rank):
        return None
    return broadcast(spark, items.toArrow())


def scan_catalogue(
    queries: DataFrame,
    catalogue: Broadcast,
    process_batch: Callable[[ItemBlock, pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition ``queries`` and call ``process_batch`` on each batch with the full catalogue."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = ItemBlock(catalogue.value) if catalogue.value.num_rows else None
        for batch in batches:
            if block is not None:
                yield from process_batch(block, batch)

    return (
        repartition_evenly(queries, "query")
        .sortWithinPartitions("query")
        .mapInArrow(scan_partition, schema)
    )
