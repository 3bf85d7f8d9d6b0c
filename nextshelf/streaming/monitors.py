"""Streaming metrics over the feed, independent of arrival order and batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions import metrics
from nextshelf.functions.dates import utc_day
from nextshelf.functions.ratings import has_rating, has_star_rating, is_read
from nextshelf.model import FactorModel
from nextshelf.operators.changes import PAIR_KEY, latest_per_pair
from nextshelf.operators.interactions import (
    ACTIVITY_THRESHOLD,
    distinct_pairs,
    filter_valid_reads,
)
from nextshelf.operators.joins import lookup_join
from nextshelf.operators.numbering import top_k_per_group
from nextshelf.operators.predictions import predict_or_flag
from nextshelf.operators.recommend import SHOWN_BOOKS
from nextshelf.sources.scratch import materialize
from nextshelf.streaming.feed import UpsertJob, deduplicate_events

MICROSECONDS_PER_HOUR = 3_600_000_000
PAIR_COLUMNS = "user_id bigint, book_id bigint"
WINDOW_START_COLUMN = "window_start"


class NewlyActiveUsers(UpsertJob):
    """Track which users cross the activity threshold through feed events, and when."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: DataFrame,
        threshold: int = ACTIVITY_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._needed = threshold + 1
        self._history = self.seeded_table(
            "history", self._books_read_before(log), ["user_id"]
        )
        self._pairs = self.table("pairs", PAIR_COLUMNS, PAIR_KEY)
        earliest_ddl = "earliest array<struct<read_at: timestamp, book_id: bigint>>"
        schema_ddl = f"user_id bigint, n_before bigint, n_new bigint, {earliest_ddl}"
        self._progress = self.table("progress", schema_ddl, ["user_id"])

    def changes(self, feed: DataFrame) -> DataFrame:
        return (
            filter_valid_reads(feed)
            .groupBy(*PAIR_KEY)
            .agg(F.min("logged_at").alias("read_at"))
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        prior_books = F.coalesce("before", F.array())
        reads = materialize(
            lookup_join(changes, self._history.read(changes), "user_id", "left")
            .filter(
                (F.size(prior_books) < self._needed)
                & ~F.array_contains(prior_books, F.col("book_id"))
            )
            .select(
                *PAIR_KEY, "read_at", F.size(prior_books).cast("long").alias("n_before")
            )
        )
        if not self._progress.has_batch(batch_id):
            self._progress.upsert(self._progress_after(reads), batch_id=batch_id)
        self._pairs.upsert(reads.select(*PAIR_KEY))

    def result(self) -> DataFrame:
        n_books = F.col("n_before") + F.col("n_new")
        activating_read = F.get(
            "earliest", (self._needed - 1 - F.col("n_before")).cast("int")
        )
        output_columns = n_books.alias("n_books"), activating_read.read_at.alias(
            "activated_at"
        )
        activated = self._progress.read().filter(n_books >= self._needed)
        return activated.select("user_id", "n_before", *output_columns)

    def _progress_after(self, reads: DataFrame) -> DataFrame:
        """Return each affected user's count of new books and up to ``_needed`` earliest reads."""
        prior_progress = self._progress.read(reads)
        new_reads = reads.join(self._pairs.read(reads), list(PAIR_KEY), "left_anti")
        counts = (
            prior_progress.drop("earliest")
            .union(new_reads.select("user_id", "n_before", F.lit(1)))
            .groupBy("user_id", "n_before")
            .agg(F.sum("n_new").alias("n_new"))
        )
        first_reads = (
            prior_progress.select("user_id", F.inline("earliest"))
            .unionByName(reads.drop("n_before"))
            .groupBy(*PAIR_KEY)
            .agg(F.min("read_at").alias("read_at"))
        )
        first_k_reads = top_k_per_group(
            first_reads, ["user_id"], ["read_at", "book_id"], self._needed
        )
        earliest = F.sort_array(F.collect_list(F.struct("read_at", "book_id"))).alias(
            "earliest"
        )
        return counts.join(first_k_reads.groupBy("user_id").agg(earliest), "user_id")

    def _books_read_before(self, log: DataFrame) -> DataFrame:
        """Collect each user's previously read books, capped at the number needed to be active."""
        pairs = distinct_pairs(filter_valid_reads(log))
        capped_pairs = top_k_per_group(pairs, ["user_id"], ["book_id"], self._needed)
        return capped_pairs.groupBy("user_id").agg(
            F.collect_list("book_id").alias("before")
        )


class BookRatings(UpsertJob):
    """Track each book's reader count and mean rating, using the latest event per user-book pair."""

    TOTALS = ("n_users", "n_readers", "n_rated", "stars")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pairs = self.table(
            "pairs", f"{PAIR_COLUMNS}, is_read int, rating int", PAIR_KEY
        )
        schema_ddl = ", ".join(f"{name} bigint" for name in ("book_id", *self.TOTALS))
        self._books = self.table("books", schema_ddl, ["book_id"])

    def changes(self, feed: DataFrame) -> DataFrame:
        latest = latest_per_pair(feed, "updated_at", "event_id", "is_read", "rating")
        return latest.drop("updated_at", "event_id")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply deltas to the totals, so cost scales with changed pairs, not book popularity."""
        if not self._books.has_batch(batch_id):
            deltas = self._shares(changes, 1).union(
                self._shares(self._pairs.read(changes), -1)
            )
            totals = (
                self._books.read(changes)
                .union(deltas)
                .groupBy("book_id")
                .sum(*self.TOTALS)
            )
            self._books.upsert(totals.toDF("book_id", *self.TOTALS), batch_id=batch_id)
        self._pairs.upsert(changes)

    def result(self) -> DataFrame:
        mean_rating = F.try_divide("stars", "n_rated")
        return self._books.read().withColumn("mean_rating", mean_rating).drop("stars")

    @staticmethod
    def _shares(pairs: DataFrame, sign: int) -> DataFrame:
        """Return each pair's contribution to its book's ``TOTALS``, multiplied by ``sign``."""
        is_rated = is_read() & has_star_rating()
        contributions = (
            (F.lit(True), 1),
            (is_read(), 1),
            (is_rated, 1),
            (is_rated, F.col("rating")),
        )
        return pairs.select(
            "book_id",
            *(F.when(cond, sign * value).otherwise(0) for cond, value in contributions),
        )


class DailyError(UpsertJob):
    """Track a model's RMSE and cold-start counts on incoming ratings per UTC day."""

    COUNTS = ("n_events", "n_cold_user", "n_cold_book", "n_scored")

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self._model = model
        counts_ddl = ", ".join(f"{name} bigint" for name in self.COUNTS)
        self._days = self.table(
            "days", f"logged_day date, {counts_ddl}, error double", ["logged_day"]
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        ratings = filter_valid_reads(feed).filter(has_rating())
        return deduplicate_events(
            ratings.select("event_id", "logged_at", *PAIR_KEY, "rating")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        if self._days.has_batch(batch_id):
            return
        batch_totals = materialize(
            predict_or_flag(self._model, changes)
            .groupBy(utc_day("logged_at").alias("logged_day"))
            .agg(
                F.count("*").alias("n_events"),
                F.count_if("cold_user").alias("n_cold_user"),
                F.count_if("cold_book").alias("n_cold_book"),
                F.count("prediction").alias("n_scored"),
                F.sum(metrics.squared_error()).alias("error"),
            )
        )
        by_day = (
            self._days.read(batch_totals)
            .unionByName(batch_totals)
            .groupBy("logged_day")
        )
        self._days.upsert(
            by_day.sum(*self.COUNTS, "error").toDF(*batch_totals.columns),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        rmse = F.sqrt(F.try_divide("error", "n_scored"))
        return self._days.read().withColumn("rmse", rmse).drop("error")


class TrendingBooks(UpsertJob):
    """Track the top ``k`` books by distinct readers in 7-day windows starting each UTC midnight.

    Events logged more than ``late_hours`` after their event time are dropped. Windows are stored in
    tables rather than streaming state, so one event's timestamp cannot close another's window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = SHOWN_BOOKS,
        late_hours: int = 72,
    ):
        super().__init__(spark, folder)
        self._k = k
        self._late_hours = late_hours
        window_ddl = "window_start timestamp"
        counts_ddl = "book_id bigint, n_readers bigint"
        self._reads = self.table(
            "reads", f"{window_ddl}, {PAIR_COLUMNS}", [WINDOW_START_COLUMN, *PAIR_KEY]
        )
        self._counts = self.table(
            "counts", f"{window_ddl}, {counts_ddl}", [WINDOW_START_COLUMN, "book_id"]
        )
        self._charts = self.table(
            "charts",
            f"{window_ddl}, rank int, {counts_ddl}",
            [WINDOW_START_COLUMN, "rank"],
            [WINDOW_START_COLUMN],
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        delay = F.unix_micros("logged_at") - F.unix_micros("updated_at")
        on_time = filter_valid_reads(feed).filter(
            delay <= self._late_hours * MICROSECONDS_PER_HOUR
        )
        return deduplicate_events(
            on_time.select("event_id", "logged_at", "updated_at", *PAIR_KEY)
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Update counts and re-rank only changed or top-k books, since counts never decrease."""
        window_start = F.window("updated_at", "7 days", "1 day").start.alias(
            WINDOW_START_COLUMN
        )
        reads = materialize(changes.select(window_start, *PAIR_KEY).distinct())
        if not self._counts.has_batch(batch_id):
            new_reads = reads.join(self._reads.read(reads), reads.columns, "left_anti")
            partial_counts = self._counts.read(reads).union(
                new_reads.select(WINDOW_START_COLUMN, "book_id", F.lit(1))
            )
            counts = partial_counts.groupBy(WINDOW_START_COLUMN, "book_id").agg(
                F.sum("n_readers").alias("n_readers")
            )
            self._counts.upsert(counts, batch_id=batch_id)
        self._reads.upsert(reads)

        candidates = self._counts.read(reads).unionByName(
            self._charts.read(reads).drop("rank")
        )
        latest = candidates.groupBy(WINDOW_START_COLUMN, "book_id").agg(
            F.max("n_readers").alias("n_readers")
        )
        top_books = top_k_per_group(
            latest, [WINDOW_START_COLUMN], [F.desc("n_readers"), "book_id"], self._k
        )
        self._charts.upsert(
            top_books.select(WINDOW_START_COLUMN, "rank", "book_id", "n_readers")
        )

    def result(self) -> DataFrame:
        return self._charts.read()
