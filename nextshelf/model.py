"""Data structures shared by the operators: a vector table and a factor model."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.limits import max_broadcast_vectors

SIDES = ("user", "book")
FACTOR_SCHEMA = "id bigint, features array<float>"


@dataclass(frozen=True)
class Vectors:
    """A table with one row per raw id in ``key`` and a ``features`` vector of length ``rank``.

    ``most_rows`` is an upper bound on the row count, taken from an actual count if one is known.
    """

    table: DataFrame
    key: str
    rank: int
    most_rows: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.table.sparkSession

    @property
    def is_small(self) -> bool:
        """Whether the table is known to be small enough to broadcast."""
        limit = max_broadcast_vectors(self.spark, self.rank)
        return self.most_rows is not None and self.most_rows <= limit

    def counted(self) -> "Vectors":
        """Return these vectors with an exact row count, unless already known to be small."""
        return self if self.is_small else replace(self, most_rows=self.table.count())

    def with_table(self, table: DataFrame) -> "Vectors":
        """Return a copy backed by ``table``, which must not have more rows than the current one."""
        return replace(self, table=table)

    def named(self, features_col: str, key_col: str | None = None) -> DataFrame:
        """Select the id and vector columns under the given aliases."""
        return self.table.select(self.key, "features").toDF(
            key_col or self.key, features_col
        )

    def for_join(
        self, features_col: str = "features", key_col: str | None = None
    ) -> DataFrame:
        """Like ``named``, but broadcast if small to avoid shuffling the other side of the join."""
        table = self.named(features_col, key_col)
        return F.broadcast(table) if self.is_small else table


@dataclass(frozen=True)
class FactorModel:
    """User and book index tables ``(idx, raw id)`` and factor tables ``(id, features)``.

    A factor row's ``id`` references the index table's ``idx``. Operators take and return only raw
    ids, through ``users`` and ``books``; an id without a factor row is unknown to the model.
    ``fitted_with`` holds the parameters needed to reproduce the fit, if known.
    """

    user_index: DataFrame
    book_index: DataFrame
    user_factors: DataFrame
    book_factors: DataFrame
    rank: int
    most_users: int | None = None
    most_books: int | None = None
    fitted_with: dict | None = None

    @classmethod
    def of_vectors(
        cls,
        user_index: DataFrame,
        book_index: DataFrame,
        users: Vectors,
        books: Vectors,
    ) -> "FactorModel":
        """Build a model from vectors, mapping their raw ids to ``idx`` via the index tables."""
        columns = F.col("idx").alias("id"), F.col("features").cast("array<float>")
        user_factors = (
            users.named("features").join(user_index, users.key).select(*columns)
        )
        book_factors = (
            books.named("features").join(book_index, books.key).select(*columns)
        )
        return cls(user_index, book_index, user_factors, book_factors, users.rank)

    @cached_property
    def users(self) -> Vectors:
        table = join_raw_ids(self.user_factors, self.user_index)
        return Vectors(table, "user_id", self.rank, self.most_users)

    @cached_property
    def books(self) -> Vectors:
        table = join_raw_ids(self.book_factors, self.book_index)
        return Vectors(table, "book_id", self.rank, self.most_books)


def join_raw_ids(factors: DataFrame, index: DataFrame) -> DataFrame:
    return index.join(factors.withColumnRenamed("id", "idx"), "idx")
