"""Predicates and validation rules for rows of the reading log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating scale. Zero means the book was not rated.
UNRATED = 0
MIN_STARS = 1
RELEVANCE_THRESHOLD = 3
MAX_STARS = 5


def is_read(flag_col: str = "is_read") -> Column:
    return F.col(flag_col) == 1


def has_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("book_id").isNotNull()


def has_rating() -> Column:
    return F.col("rating").isNotNull()


def has_star_rating() -> Column:
    return F.col("rating").between(MIN_STARS, MAX_STARS)


def is_relevant(threshold: float = RELEVANCE_THRESHOLD) -> Column:
    return F.col("rating") >= threshold


def row_status() -> Column:
    """Return a row's first validation failure, or ``ok`` if it is valid."""
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("book_id").isNull(), "null_book")
        .when(F.col("is_read").isNull() | ~F.col("is_read").isin(0, 1), "bad_flag")
        .when(~has_rating(), "null_rating")
        .when(~F.col("rating").between(UNRATED, MAX_STARS), "bad_rating")
        .otherwise("ok")
    )
