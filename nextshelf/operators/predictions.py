"""Predictions and similarity scores for given user-book pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.vectors import dot, norm
from nextshelf.model import FactorModel, Vectors
from nextshelf.operators.interactions import distinct_pairs
from nextshelf.operators.joins import lookup_join
from nextshelf.operators.vectors import max_squared_norm


def join_vectors_and_predict(
    pairs: DataFrame, users: Vectors, books: Vectors, how: str = "inner"
) -> DataFrame:
    """Add ``user_vector``, ``book_vector`` and their unclipped inner product, ``prediction``."""
    pairs = lookup_join(pairs, users.for_join("user_vector"), "user_id", how)
    pairs = lookup_join(pairs, books.for_join("book_vector"), "book_id", how)
    return pairs.withColumn("prediction", dot("user_vector", "book_vector"))


def predict_ratings(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction``, dropping rows whose user or book is not in the model."""
    return join_vectors_and_predict(pairs, model.users, model.books).drop(
        "user_vector", "book_vector"
    )


def predict_or_flag(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` and cold-start flags, keeping all rows.

    ``prediction`` is null where ``cold_user`` or ``cold_book`` is true.
    """
    flags = {
        "cold_user": F.col("user_vector").isNull(),
        "cold_book": F.col("book_vector").isNull(),
    }
    scored = join_vectors_and_predict(pairs, model.users, model.books, "left")
    return scored.withColumns(flags).drop("user_vector", "book_vector")


def compute_cosine_scores(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Compute the inner product and cosine similarity of each distinct pair known to the model.

    ``augmented_cosine`` is the similarity in the augmented space, which the index uses for ranking.
    """
    user_norm = norm("user_vector")
    max_book_norm = F.sqrt(max_squared_norm(model.books))
    return join_vectors_and_predict(
        distinct_pairs(pairs), model.users, model.books
    ).select(
        "user_id",
        "book_id",
        F.col("prediction").alias("score"),
        F.try_divide("prediction", user_norm * norm("book_vector")).alias("cosine"),
        F.try_divide("prediction", user_norm * max_book_norm).alias("augmented_cosine"),
    )
