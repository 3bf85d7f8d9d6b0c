"""Change feed reader and base classes for streaming jobs."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nextshelf.sources import files
from nextshelf.sources.keyed_table import KeyedTable
from nextshelf.sources.scratch import ScratchFolder, short_lived

FEED_SCHEMA = (
    "event_id bigint, user_id bigint, book_id bigint, is_read int, rating int, "
    "updated_at timestamp, review_text string, logged_at timestamp"
)

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts folders and globs, so wrap the file name in a glob.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    return reader.parquet(path)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop duplicate events. Duplicates share ``logged_at``, which lets a watermark evict state."""
    return events.dropDuplicates(["event_id", "logged_at"])


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``ROCKSDB_STATE_CONF`` to unset keys so a starting query inherits them."""
    unset_keys = [
        key for key in ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class FeedJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the events processed so far."""

    def start(
        self,
        feed: DataFrame,
        trigger_interval: str | None = None,
        forget_after: str | None = None,
    ) -> StreamingQuery:
        """Run every ``trigger_interval`` (e.g. ``"1 minute"``), or with ``availableNow`` if unset.

        ``forget_after`` sets a watermark delay on ``logged_at``. Event ids older than the watermark
        are evicted from state, and events that arrive behind it are dropped.
        """
        if forget_after:
            feed = feed.withWatermark("logged_at", forget_after)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(feed).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(
        self,
        feed: DataFrame,
        trigger_interval: str | None = None,
        forget_after: str | None = None,
    ) -> DataFrame:
        """Like ``start``, but block until the query terminates and return the result."""
        self.start(feed, trigger_interval, forget_after).awaitTermination()
        return self.result()


class UpsertJob(FeedJob):
    """A job that upserts each micro-batch into keyed tables, reading only the affected keys.

    Spark replays the last batch after a restart, so ``apply`` must be idempotent. Tables of
    running totals record the last applied batch id for this purpose.
    """

    @abstractmethod
    def changes(self, feed: DataFrame) -> DataFrame:
        """Return the stream of new or updated rows."""

    @abstractmethod
    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Update the tables with a materialized, non-empty batch of ``changes``."""

    def table(
        self,
        name: str,
        schema_ddl: str | None,
        keys: Sequence[str],
        lookup_keys: Sequence[str] = (),
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", keys, lookup_keys, schema_ddl
        )

    def seeded_table(
        self,
        name: str,
        seed_df: DataFrame,
        keys: Sequence[str],
        lookup_keys: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a keyed table, initializing it from ``seed_df`` if it does not exist yet."""
        table = self.table(name, None, keys, lookup_keys)
        if not table.exists():
            table.upsert(seed_df)
        return table

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        def apply_batch(changes: DataFrame, batch_id: int) -> None:
            with short_lived(self.spark):
                # Re-read the batch in the job's own session so AQE can handle skewed join keys.
                staging_path = ScratchFolder(self.spark).path
                changes.write.parquet(staging_path)
                changes = self.spark.read.schema(changes.schema).parquet(staging_path)
                if not changes.isEmpty():
                    self.apply(changes, batch_id)

        return (
            self.changes(feed)
            .writeStream.outputMode("update")
            .foreachBatch(apply_batch)
        )
