"""Jobs that append events to Parquet folders with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nextshelf.functions.ratings import row_status
from nextshelf.operators.interactions import active_users, filter_valid_reads
from nextshelf.operators.joins import lookup_join
from nextshelf.operators.splits import SPLITS, SplitRule, sample_users
from nextshelf.sources import files
from nextshelf.sources.versions import VersionedOutput
from nextshelf.streaming.feed import FEED_SCHEMA, FeedJob, UpsertJob, deduplicate_events


class IngestFeed(FeedJob):
    """Write valid events to ``events/outcome=accepted`` and the rest to ``outcome=quarantine``.

    Read ``events`` from its root; otherwise Spark will not skip files from uncommitted batches.
    """

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        outcome = F.when(F.col("status") == "ok", "accepted").otherwise("quarantine")
        events = (
            deduplicate_events(feed)
            .withColumn("status", row_status())
            .withColumn("outcome", outcome)
        )
        sink = events.writeStream.format("parquet").partitionBy("outcome")
        return sink.option("path", f"{self.folder}/events")

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(f"{FEED_SCHEMA}, status string, outcome string")
        return reader.parquet(f"{self.folder}/events").drop("outcome")


class RouteSplits(UpsertJob):
    """Append reads by the log's active users to ``events/split=...`` using the batch split rule."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: DataFrame,
        rule: SplitRule = SplitRule(fraction=1.0),
    ):
        super().__init__(spark, folder)
        self._rule = rule
        active_user_ids = active_users(log, rule.more_than).select("user_id")
        self._active = self.seeded_table("active_users", active_user_ids, ["user_id"])
        self._batches = VersionedOutput(spark, f"{self.folder}/batches")

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_events(sample_users(filter_valid_reads(feed), self._rule))

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Stage and commit all of the batch's files before moving any into ``events``."""
        version = self._batches.current()
        if version is None or version.notes["batch_id"] < batch_id:
            active_reads = lookup_join(
                changes, self._active.read(changes), "user_id", "left_semi"
            )
            routed = active_reads.withColumn("split", self._rule.split())
            with self._batches.publish(batch_id=batch_id) as version:
                routed.write.partitionBy("split").parquet(version.path)
        for partition in (f"split={split}" for split in SPLITS):
            files.move_files(
                self.spark,
                f"{version.path}/{partition}",
                f"{self.folder}/events/{partition}",
            )

    def result(self) -> DataFrame:
        folders = [
            path for path in [f"{self.folder}/events"] if files.exists(self.spark, path)
        ]
        routed = self.spark.read.schema(f"{FEED_SCHEMA}, split string").parquet(
            *folders
        )
        return routed.select("event_id", "user_id", "book_id", "rating", "split")
