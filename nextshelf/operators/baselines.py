"""Simple baselines to compare a factor model against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.ratings import MAX_STARS, MIN_STARS
from nextshelf.operators.evaluation import (
    aggregate_hits,
    rank_in_list,
    ranking_means,
    relevant_pairs,
)
from nextshelf.operators.interactions import filter_rated
from nextshelf.operators.joins import lookup_join
from nextshelf.operators.recommend import EVALUATED_BOOKS, get_popular_books
from nextshelf.sources.scratch import ScratchTable


def popularity_baseline(
    interactions: DataFrame, held_out: DataFrame, k: int = EVALUATED_BOOKS
) -> DataFrame:
    """Compute ranking metrics for recommending the ``k`` most-read books to every user."""
    recommendations = relevant_pairs(held_out).withColumn(
        "predicted", get_popular_books(interactions, k).scalar()
    )
    hits = aggregate_hits(
        recommendations.select("user_id", rank_in_list().alias("place"))
    )
    return hits.agg(*ranking_means(k))


def bias_baseline(train: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``prediction``: the global mean plus book and user biases, clipped to the rating range.

    Ids missing from ``train`` have zero bias, so unlike a factor model this scores every row.
    """
    train = filter_rated(train)
    book_stats = ScratchTable(
        train.groupBy("book_id").agg(
            F.sum("rating").alias("total"), F.count("*").alias("n")
        ),
        overall=F.sum("total") / F.sum("n"),
    )
    book_means = book_stats.rows.select(
        "book_id", (F.col("total") / F.col("n")).alias("book_mean")
    )
    user_biases = (
        lookup_join(train, book_means, "book_id")
        .groupBy("user_id")
        .agg(F.avg(F.col("rating") - F.col("book_mean")).alias("user_offset"))
    )
    base_rating = F.coalesce("book_mean", F.lit(book_stats.measures["overall"]))
    prediction = base_rating + F.coalesce("user_offset", F.lit(0.0))
    clipped = F.when(prediction < MIN_STARS, MIN_STARS).when(
        prediction > MAX_STARS, MAX_STARS
    )
    joined_df = lookup_join(
        lookup_join(df, book_means, "book_id", "left"), user_biases, "user_id", "left"
    )
    return joined_df.select(
        *df.columns, clipped.otherwise(prediction).alias("prediction")
    )
