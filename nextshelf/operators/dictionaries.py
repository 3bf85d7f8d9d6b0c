"""Map raw ids to contiguous indices, stored as DataFrames to support any vocabulary size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.concurrency import map_concurrently
from nextshelf.model import SIDES
from nextshelf.operators.joins import lookup_join
from nextshelf.operators.numbering import add_global_row_number


@dataclass(frozen=True)
class Dictionary:
    """An ``(idx, raw id, n_rows)`` index with its id count and the sum and max of ``n_rows``."""

    index: DataFrame
    n_ids: int
    n_rows: int
    most_rows: int


def build_dictionary(df: DataFrame, key: str) -> Dictionary:
    """Index non-null ``key`` values from 0, by descending frequency and then by id as a string."""
    return _assign_indices(_count_ids(df, key), key)


def build_dictionaries(df: DataFrame) -> list[Dictionary]:
    """Build the user and book dictionaries concurrently."""
    return map_concurrently(
        df.sparkSession, lambda side: build_dictionary(df, f"{side}_id"), SIDES
    )


def extend_dictionary(
    index: DataFrame, df: DataFrame, key: str, reserved: DataFrame | None = None
) -> DataFrame:
    """Append the unseen ids in ``df`` to ``index``. New indices start above both the highest
    existing ``idx`` and every value in the single-column DataFrame ``reserved``."""
    new_entries = _assign_indices(
        _count_ids(df, key).join(index, key, "left_anti"), key
    ).index
    used_indices = index if reserved is None else index.select("idx").union(reserved)
    next_idx = used_indices.agg(F.coalesce(F.max("idx") + 1, F.lit(0))).scalar()
    return index.select("idx", key, F.lit(False).alias("is_new")).union(
        new_entries.select(F.col("idx") + next_idx, key, F.lit(True))
    )


def encode_ids(df: DataFrame, *indexes: DataFrame) -> DataFrame:
    """Add ``user_idx`` or ``book_idx`` for each index, dropping rows with a null or unknown id."""
    for side, entries in map(_entries, indexes):
        df = lookup_join(df, entries, f"{side}_id")
    return df


def decode_ids(df: DataFrame, *indexes: DataFrame) -> DataFrame:
    """Add the raw id column for each index by looking up ``user_idx`` or ``book_idx``."""
    for side, entries in map(_entries, indexes):
        df = lookup_join(df, entries, f"{side}_idx")
    return df


def union_sides(users: DataFrame, books: DataFrame) -> DataFrame:
    """Union user and book DataFrames with matching non-id columns into ``(side, id, ...)``."""

    def add_side_label(df: DataFrame, side: str) -> DataFrame:
        other_columns = [name for name in df.columns if name != f"{side}_id"]
        return df.select(
            F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), *other_columns
        )

    return add_side_label(users, "user").unionByName(add_side_label(books, "book"))


def _entries(index: DataFrame) -> tuple[str, DataFrame]:
    side = next(side for side in SIDES if f"{side}_id" in index.columns)
    return side, index.select(f"{side}_id", F.col("idx").alias(f"{side}_idx"))


def _count_ids(df: DataFrame, key: str) -> DataFrame:
    return (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n_rows"))
    )


def _assign_indices(counts: DataFrame, key: str) -> Dictionary:
    numbered, stats = add_global_row_number(
        counts.withColumn("as_text", F.col(key).cast("string")),
        [F.desc("n_rows"), "as_text"],
        "idx",
        total=F.sum("n_rows"),
        most=F.max("n_rows"),
    )
    index = numbered.select("idx", key, "n_rows")
    return Dictionary(index, stats["count"], stats["total"] or 0, stats["most"] or 0)
