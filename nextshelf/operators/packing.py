"""Tables that are stored once and read by many tasks, instead of being shuffled to each of them.

Rows are *packed*: serialized in batches into binary values, which Spark passes on without
per-row conversion. Every task reads every shard, so callers check the table's size first, as for a
broadcast.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.draws import hash_bucket
from nextshelf.kernels.arrays import serialize_batches, deserialize_table
from nextshelf.limits import BLOCK_PAIRS
from nextshelf.model import Vectors
from nextshelf.sources.scratch import ScratchFolder
from nextshelf.sources.tables import write_table_with_metrics

PACKED_COLUMN = "packed binary"

# A block with fewer pairs does not justify another scan of the shards, even if cores are idle.
MIN_PACKED_PAIRS = 250_000

BlockProcessor = Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class PackedVectors(Vectors):
    """Vectors whose ``table`` is deserialized from stored ``shards``."""

    shards: DataFrame = field(kw_only=True)

    @classmethod
    def of(
        cls, shards: DataFrame, schema: str, key: str, rank: int, max_rows: int
    ) -> Self:
        return cls(
            shards.mapInArrow(_unpack_batches, schema),
            key,
            rank,
            max_rows,
            shards=shards,
        )

    def with_shards(self, shards: DataFrame) -> Self:
        """Return the same vectors backed by another copy of their shards."""
        return self.of(
            shards, self.table.schema.toDDL(), self.key, self.rank, self.most_rows
        )

    def with_table(self, table: DataFrame) -> Vectors:
        return Vectors(table, self.key, self.rank, self.most_rows)


class ShardChain:
    """Manages the intermediate results of an iterative job, each derived from the previous one.

    Each result is either cached or checkpointed to storage. Everything since the last checkpoint is
    retained, so losing an executor only requires recomputing its own partitions of those results.
    """

    def __init__(self):
        self._kept = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._kept.close()

    def cache(self, vectors: PackedVectors) -> PackedVectors:
        """Cache the shards eagerly.

        The RDD round trip preserves lineage but truncates the query plan, which would otherwise
        grow exponentially.
        """
        shards = vectors.spark.createDataFrame(
            vectors.shards.rdd, vectors.shards.schema
        ).persist()
        self._kept.callback(shards.unpersist)
        shards.write.format("noop").mode("append").save()
        return vectors.with_shards(shards)

    def write(self, vectors: PackedVectors) -> PackedVectors:
        """Checkpoint the shards to Parquet, truncating lineage and freeing all earlier results."""
        folder = ScratchFolder(vectors.spark)
        vectors.shards.write.parquet(folder.path, compression="none")
        self._kept.close()
        self._kept.callback(folder.discard)
        return vectors.with_shards(
            vectors.spark.read.schema(PACKED_COLUMN).parquet(folder.path)
        )


def write_vectors(
    vectors: Vectors, path: str, in_shards: bool, **metrics: Column
) -> tuple[Vectors, dict]:
    """Write ``vectors``; return the stored copy and metadata with the ``metrics`` and layout."""
    metrics = {"n_ids": F.count("*"), **metrics}
    if in_shards:
        observation = Observation()
        metric_columns = (metric.alias(name) for name, metric in metrics.items())
        table = vectors.table.observe(observation, *metric_columns).select(
            vectors.key, "features"
        )
        table.mapInArrow(_pack_batches, PACKED_COLUMN).write.parquet(
            path, compression="none"
        )
        metric_values = observation.get
    else:
        table, metric_values = write_table_with_metrics(vectors.table, path, **metrics)
    metadata = metric_values | {"schema": table.schema.toDDL(), "in_shards": in_shards}
    return (
        read_vectors(vectors.spark, path, vectors.key, vectors.rank, metadata),
        metadata,
    )


def read_vectors(
    spark: SparkSession, path: str, key: str, rank: int, metadata: dict
) -> Vectors:
    """Read vectors written by ``write_vectors``, using the ``metadata`` it returned."""
    if not metadata.get("in_shards"):
        return Vectors(
            spark.read.schema(metadata["schema"]).parquet(path),
            key,
            rank,
            metadata["n_ids"],
        )
    shards = spark.read.schema(PACKED_COLUMN).parquet(path)
    return PackedVectors.of(shards, metadata["schema"], key, rank, metadata["n_ids"])


def pack_blocks(
    pairs: DataFrame,
    n_pairs: int,
    partition_key: Column,
    prepare_block: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Hash-partition ``pairs`` and serialize each partition as one block.

    The block count is rounded up to a multiple of the core count when there are enough pairs.
    """
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    min_blocks = math.ceil(n_pairs / BLOCK_PAIRS.of(pairs.sparkSession))
    n_blocks = max(
        1,
        min_blocks,
        min(cores * math.ceil(min_blocks / cores), n_pairs // MIN_PACKED_PAIRS),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            block = prepare_block(pa.Table.from_batches(batch_list))
            yield pa.record_batch(
                {"packed": serialize_batches(block.to_batches(), "zstd")}
            )

    partitioned = pairs.repartitionById(n_blocks, hash_bucket(partition_key, n_blocks))
    return partitioned.mapInArrow(pack_partition, PACKED_COLUMN)


def map_blocks_with_shards(
    blocks: DataFrame, shards: DataFrame, process_block: BlockProcessor, schema: str
) -> DataFrame:
    """Call ``process_block`` with each block from ``pack_blocks`` and an iterator of all ``shards``.

    The nested loop join buffers its right side and streams its left side. A block matches only the
    first streamed row, and shards are paired with a null placeholder, so each block is emitted once.
    """

    def unpack_and_process(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for is_block, block in rows:
            if not is_block.as_py():
                raise RuntimeError(
                    "a shard arrived before the block that it was meant for"
                )
            yield from process_block(
                deserialize_table(block),
                (deserialize_table(row) for _, row in rows if row.is_valid),
            )

    padded_shards = shards.union(
        shards.sparkSession.range(0, 1, 1, 1).select(F.lit(None))
    )
    streamed = padded_shards.coalesce(1).withColumn(
        "is_first", F.monotonically_increasing_id() == 0
    )
    buffered = blocks.select(
        F.posexplode(F.array("packed", F.lit(None))).alias("pos", "block")
    )
    # A null check on the block itself would copy it once per shard.
    is_block = F.col("pos") == 0
    joined = streamed.join(
        buffered.hint("shuffle_replicate_nl"), F.col("is_first") | ~is_block
    )
    rows = joined.select(
        is_block.alias("is_block"), F.coalesce("block", "packed").alias("packed")
    )
    return rows.mapInArrow(unpack_and_process, schema)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"packed": serialize_batches([batch])})


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["packed"]:
            yield from deserialize_table(shard).to_batches()
