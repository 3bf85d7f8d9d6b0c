"""Jobs that incrementally update vectors and recommendations from streaming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.concurrency import map_concurrently
from nextshelf.functions.ratings import has_rating
from nextshelf.model import SIDES, FactorModel, Vectors
from nextshelf.operators.changes import PAIR_KEY
from nextshelf.operators.dictionaries import build_dictionary, union_sides
from nextshelf.operators.interactions import filter_read, filter_valid_reads
from nextshelf.operators.joins import lookup_join, disable_broadcast
from nextshelf.operators.least_squares import (
    DEFAULT_REG,
    PARTNER_KEY,
    RidgeSolver,
    aggregate_by_pair,
    to_rating_sums,
)
from nextshelf.operators.recommend import (
    LIST_COLUMNS,
    SHOWN_BOOKS,
    explode_recommendations,
)
from nextshelf.operators.search.top_k import ExactSearch
from nextshelf.operators.vectors import filter_known_ids
from nextshelf.sources.keyed_table import KeyedTable
from nextshelf.sources.models import save_model
from nextshelf.sources.scratch import ScratchTable, materialize
from nextshelf.sources.versions import VersionedOutput
from nextshelf.streaming.feed import UpsertJob, deduplicate_events


class RatingsJob(UpsertJob):
    """Base job that maintains rating sums per user-book pair from the log and the feed."""

    def __init__(self, spark: SparkSession, folder: str, log: DataFrame, reg: float):
        super().__init__(spark, folder)
        self.reg = reg
        self._logged = aggregate_by_pair(to_rating_sums(filter_read(log)))

    def changes(self, feed: DataFrame) -> DataFrame:
        ratings = filter_valid_reads(feed).filter(has_rating())
        return deduplicate_events(
            ratings.select("event_id", "logged_at", "user_id", "book_id", "rating")
        )

    def ratings_by(self, key: str) -> KeyedTable:
        """Return a table of rating sums optimised for lookups by ``key``."""
        return self.seeded_table(f"ratings_by_{key}", self._logged, PAIR_KEY, [key])

    @staticmethod
    def add_once(ratings: KeyedTable, events: DataFrame, batch_id: int) -> None:
        if not ratings.has_batch(batch_id):
            existing = ratings.read(events).join(events, list(PAIR_KEY), "left_semi")
            ratings.upsert(
                aggregate_by_pair(existing.unionByName(to_rating_sums(events))),
                batch_id=batch_id,
            )


class RefreshRecommendations(RatingsJob):
    """Recompute a user's vector and top-k unrated books whenever they submit a rating."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: DataFrame,
        books: Vectors,
        k: int = SHOWN_BOOKS,
        reg: float = DEFAULT_REG,
    ):
        super().__init__(spark, folder, log, reg)
        self._books = books
        self._search = ExactSearch(books)
        self._k = k
        self._ratings = self.ratings_by("user_id")
        schema_ddl = "user_id bigint, book_ids array<bigint>, scores array<double>"
        self._lists = self.table("lists", schema_ddl, ["user_id"])

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.add_once(self._ratings, changes, batch_id)
        affected_users = materialize(
            filter_known_ids(self._books, changes).select("user_id").distinct()
        )
        ratings = ScratchTable(
            filter_known_ids(self._books, self._ratings.read(affected_users))
        )
        users = RidgeSolver(ratings, "user_id").solve(self._books, self.reg)
        users = users.with_table(materialize(users.table))
        recommendations = self._search.top_k(users, self._k, seen=ratings.rows).toDF(
            *LIST_COLUMNS
        )
        # Users with no remaining candidates get a null list, which clears their previous one.
        updates = users.table.select("user_id").join(
            disable_broadcast(recommendations), "user_id", "left"
        )
        self._lists.upsert(updates)

    def result(self) -> DataFrame:
        return explode_recommendations(self._lists.read())


class RefreshModel(RatingsJob):
    """Update the model from each batch of ratings, writing only the changed vectors.

    Vectors are recomputed from the full rating history, first for the batch's users and then for
    its books. New ids are indexed after existing ones and get a vector once they rate, or are rated
    by, an id that has one. A full snapshot is published under ``model`` every ``publish_every``
    batches and at the end of ``catch_up``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: DataFrame,
        model: FactorModel,
        reg: float = DEFAULT_REG,
        publish_every: int = 100,
    ):
        super().__init__(spark, folder, log, reg)
        self._first_model = model
        self._publish_every = publish_every
        self._versions = VersionedOutput(spark, f"{self.folder}/model")
        self._ratings = dict(
            zip(PAIR_KEY, map_concurrently(spark, self.ratings_by, PAIR_KEY))
        )
        self._entries = dict(
            zip(PAIR_KEY, map_concurrently(spark, self._entries_of, SIDES))
        )

    def current_model(self) -> FactorModel:
        entries = [self._entries[key].read() for key in PAIR_KEY]
        indexes = (df.select("idx", key) for df, key in zip(entries, PAIR_KEY))
        factors = (
            df.dropna().select(F.col("idx").alias("id"), "features") for df in entries
        )
        return FactorModel(*indexes, *factors, self._first_model.rank)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        map_concurrently(
            self.spark,
            lambda key: self.add_once(self._ratings[key], changes, batch_id),
            PAIR_KEY,
        )
        for key in PAIR_KEY:
            if not self._entries[key].has_batch(batch_id):
                self._resolve(key, changes, batch_id)
        self._publish_if_behind_by(self._publish_every)

    def catch_up(
        self,
        feed: DataFrame,
        trigger_interval: str | None = None,
        forget_after: str | None = None,
    ) -> DataFrame:
        result = super().catch_up(feed, trigger_interval, forget_after)
        self._publish_if_behind_by(1)
        return result

    def result(self) -> DataFrame:
        """Return current vectors, marked ``added``, ``updated`` or ``kept`` vs. the initial model."""

        def diff_vectors(current: Vectors, initial: Vectors) -> DataFrame:
            change_type = (
                F.when(F.col("before").isNull(), "added")
                .when(F.col("before") == F.col("features"), "kept")
                .otherwise("updated")
            )
            joined = current.table.join(initial.named("before"), current.key, "left")
            return joined.select(
                current.key, "idx", "features", change_type.alias("change")
            )

        model = self.current_model()
        initial = self._first_model
        return union_sides(
            diff_vectors(model.users, initial.users),
            diff_vectors(model.books, initial.books),
        )

    def _entries_of(self, side: str) -> KeyedTable:
        """Return the table mapping each raw id to its ``idx`` and nullable ``features``."""
        key, model = f"{side}_id", self._first_model
        factors = getattr(model, f"{side}_factors").withColumnRenamed("id", "idx")
        entries = getattr(model, f"{side}_index").join(factors, "idx", "left")
        return self.seeded_table(
            f"{side}_vectors", entries.select(key, "idx", "features"), [key]
        )

    def _resolve(self, key: str, events: DataFrame, batch_id: int) -> None:
        entries = self._entries[key]
        fixed_key = PARTNER_KEY[key]
        ratings = materialize(self._ratings[key].read(events))
        fixed_side = ScratchTable(self._entries[fixed_key].read(ratings).dropna())
        fixed_vectors = Vectors(
            fixed_side.rows, fixed_key, self._first_model.rank, fixed_side.count
        )
        matched_ratings = ScratchTable(filter_known_ids(fixed_vectors, ratings))
        solved_vectors = RidgeSolver(matched_ratings, key).solve(
            fixed_vectors, self.reg
        )

        next_idx = entries.notes.get("first_free")
        if next_idx is None:
            next_idx = entries.read().agg(F.max("idx") + 1).first()[0] or 0
        known_ids = entries.read(events).select(key, "idx")
        new_ids = build_dictionary(
            lookup_join(events, known_ids, key, "left_anti"), key
        )
        indexed_ids = known_ids.union(
            new_ids.index.select(key, F.col("idx") + next_idx)
        )
        updates = indexed_ids.join(
            solved_vectors.named("features"), key, "left"
        ).filter(F.isnotnull("features") | (F.col("idx") >= next_idx))
        float_updates = updates.withColumn(
            "features", F.col("features").cast("array<float>")
        )
        entries.upsert(
            float_updates, batch_id=batch_id, first_free=next_idx + new_ids.n_ids
        )

    def _publish_if_behind_by(self, n_batches: int) -> None:
        published = self._versions.current()
        last_batch_id = self._entries["book_id"].notes.get("batch_id", -1)
        if (
            last_batch_id - (published.notes["batch_id"] if published else -1)
            >= n_batches
        ):
            save_model(
                self.current_model(), self._versions.folder, batch_id=last_batch_id
            )
