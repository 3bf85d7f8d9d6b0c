"""Filters, counts and set operations on user-book interactions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.ratings import (
    RELEVANCE_THRESHOLD,
    has_ids,
    has_rating,
    is_read,
    is_relevant,
)
from nextshelf.operators.joins import lookup_join

# A user must have read more than this many distinct books to be included in training.
ACTIVITY_THRESHOLD = 30


def project_ratings(
    df: DataFrame,
    user_col: str = "user_id",
    book_col: str = "book_id",
    rating_col: str = "rating",
) -> DataFrame:
    """Select the three columns needed for fitting and scoring, aliased to their standard names."""
    return df.select(
        F.col(user_col).alias("user_id"),
        F.col(book_col).alias("book_id"),
        F.col(rating_col).alias("rating"),
    )


def filter_read(df: DataFrame, flag_col: str = "is_read") -> DataFrame:
    """Keep rows where the book was read rather than only shelved, including unrated rows."""
    return df.filter(is_read(flag_col))


def filter_relevant(df: DataFrame, threshold: float = RELEVANCE_THRESHOLD) -> DataFrame:
    """Keep rows whose rating passes the relevance threshold."""
    return df.filter(is_relevant(threshold))


def binarize_ratings(
    df: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Replace relevant ratings with 1.0 and all others, including nulls, with 0.0."""
    return df.withColumn("rating", F.when(is_relevant(threshold), 1.0).otherwise(0.0))


def filter_valid_reads(interactions: DataFrame) -> DataFrame:
    """Keep read interactions that have both a user id and a book id."""
    return filter_read(interactions).filter(has_ids())


def filter_rated(df: DataFrame) -> DataFrame:
    """Keep rows usable for training or evaluation, including zero ratings and duplicates."""
    return project_ratings(df.filter(has_ids() & has_rating()))


def training_rows(interactions: DataFrame) -> DataFrame:
    return filter_rated(filter_read(interactions))


def distinct_pairs(df: DataFrame) -> DataFrame:
    return df.filter(has_ids()).select("user_id", "book_id").distinct()


def distinct_users(df: DataFrame) -> DataFrame:
    return df.filter(F.col("user_id").isNotNull()).select("user_id").distinct()


def user_activity(
    interactions: DataFrame, activity_threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Count rows and distinct books read per user, flagging book counts above the threshold."""
    return (
        interactions.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.when(is_read(), F.col("book_id"))).alias("n_books"),
        )
        .withColumn("is_active", F.col("n_books") > activity_threshold)
    )


def active_users(
    interactions: DataFrame, activity_threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Return read and book counts for users who read over ``activity_threshold`` distinct books."""
    return (
        user_activity(filter_valid_reads(interactions), activity_threshold)
        .filter("is_active")
        .drop("is_active")
    )


def book_readers(interactions: DataFrame) -> DataFrame:
    """Count the distinct users who read each book, omitting unread books."""
    return (
        filter_valid_reads(interactions)
        .groupBy("book_id")
        .agg(F.count_distinct("user_id").alias("n_readers"))
    )


def restrict_to_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose user id appears in ``users``. Duplicates in ``users`` have no effect."""
    return lookup_join(df, distinct_users(users), "user_id", "left_semi")


def union_interactions(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def subtract_interactions(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Remove all rows found in ``existing`` using a null-safe anti join, keeping other duplicates.

    This differs from ``subtract``, which deduplicates, and ``exceptAll``, which removes one copy
    per match. ``existing`` is usually much larger, so it is prefiltered by row hash.
    """
    columns = df.columns
    row_hash = F.xxhash64(*columns).alias("row_hash")
    hashes = df.select(row_hash).distinct()
    candidates = lookup_join(
        existing.select(*columns, row_hash), hashes, "row_hash", "left_semi"
    )
    candidates = candidates.select(
        *(F.col(name).alias(f"known_{name}") for name in columns)
    ).distinct()
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in columns
    ]
    return df.join(candidates, join_conditions, "left_anti")


def replace_ids_with_handles(df: DataFrame, user_map: DataFrame) -> DataFrame:
    """Replace each user id with its ``user_handle``, dropping users without one."""
    handles = user_map.select("user_id", "user_handle").filter(
        F.col("user_handle").isNotNull()
    )
    joined = lookup_join(df, handles, "user_id")
    return joined.withColumn("user_id", F.col("user_handle")).drop("user_handle")
