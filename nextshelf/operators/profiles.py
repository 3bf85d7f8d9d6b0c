"""Profiling statistics for the interaction log, used to guide data preparation and sizing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions.dates import utc_month
from nextshelf.functions.ratings import MAX_STARS, MIN_STARS, UNRATED, has_star_rating
from nextshelf.operators.interactions import (
    ACTIVITY_THRESHOLD,
    filter_valid_reads,
    union_interactions,
    user_activity,
)
from nextshelf.operators.joins import lookup_join
from nextshelf.sources.scratch import materialize

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def count_by_status(df: DataFrame) -> DataFrame:
    """Count rows, distinct users and distinct books per ``status``."""
    return df.groupBy("status").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("book_id").alias("n_books"),
    )


def profile_matrices(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with the shape, density, duplication and skew of its valid reads."""
    return union_interactions(
        *(_profile_table(name, table) for name, table in tables.items())
    )


def _profile_table(source: str, table: DataFrame) -> DataFrame:
    aggregations = {
        "n_rows": F.count("*"),
        "n_unrated": F.count_if(F.coalesce("rating", F.lit(UNRATED)) == UNRATED),
        "n_ratings": F.count("rating"),
        "rating_sum": F.sum("rating"),
    }
    stats_by_id = (
        filter_valid_reads(table)
        .groupBy("user_id", "book_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupingSets([["user_id"], ["book_id"]], "user_id", "book_id")
        .agg(
            F.count("*").alias("n_pairs"),
            *(F.sum(name).alias(name) for name in aggregations)
        )
    )

    def metric_by(key: str, name: str) -> Column:
        return F.when(F.col(key).isNotNull(), F.col(name))

    def sum_metric(name: str) -> Column:
        return F.coalesce(F.sum(metric_by("user_id", name)), F.lit(0))

    matrix_size = F.count("user_id").cast("double") * F.count("book_id")
    return stats_by_id.agg(
        F.lit(source).alias("source"),
        sum_metric("n_rows").alias("n_rows"),
        F.count("user_id").alias("n_users"),
        F.count("book_id").alias("n_books"),
        sum_metric("n_pairs").alias("n_pairs"),
        F.try_divide(sum_metric("n_pairs"), matrix_size).alias("density"),
        sum_metric("n_unrated").alias("n_unrated"),
        F.try_divide(sum_metric("rating_sum"), sum_metric("n_ratings")).alias(
            "mean_rating"
        ),
        F.max(metric_by("user_id", "n_pairs")).alias("max_user_books"),
        F.max(metric_by("book_id", "n_pairs")).alias("max_book_users"),
    )


def book_rating_stats(log: DataFrame) -> DataFrame:
    """Compute each book's reader count, 1-5 star histogram and mean rating.

    Only the latest record of each user-book pair is counted.
    """
    latest_rating = F.max(F.struct("updated_at", "rating"))["rating"]
    star_counts = (
        F.count_if(F.col("rating") == star) for star in range(MIN_STARS, MAX_STARS + 1)
    )
    return (
        filter_valid_reads(log)
        .groupBy("user_id", "book_id")
        .agg(latest_rating.alias("rating"))
        .groupBy("book_id")
        .agg(
            F.count("*").alias("n_readers"),
            F.array(*star_counts).alias("stars"),
            F.avg(F.when(has_star_rating(), F.col("rating"))).alias("mean_rating"),
        )
    )


def activity_threshold_sweep(log: DataFrame) -> DataFrame:
    """Count the users, rows and books retained at each activity threshold.

    A book is retained as long as its most active reader is, so all three counts are cumulative sums
    over one histogram. The histogram is small: ``d`` distinct activity levels require at least
    ``d * d / 2`` pairs.
    """
    reads = filter_valid_reads(log)
    activity = user_activity(reads).select(
        "user_id", "n_rows", F.col("n_books").alias("more_than")
    )
    users = materialize(activity)
    books = (
        lookup_join(reads.select("user_id", "book_id"), users, "user_id")
        .groupBy("book_id")
        .agg(F.max("more_than").alias("more_than"))
    )
    fixed_thresholds = (
        log.sparkSession.range(1)
        .select(F.explode(F.lit([0, ACTIVITY_THRESHOLD])))
        .toDF("more_than")
    )
    histogram = (
        users.unionByName(books, allowMissingColumns=True)
        .unionByName(fixed_thresholds, allowMissingColumns=True)
        .groupBy("more_than")
        .agg(
            F.count("user_id").alias("n_users"),
            F.sum("n_rows").alias("n_rows"),
            F.count("book_id").alias("n_books"),
        )
    )
    above_threshold = Window.orderBy(F.desc("more_than")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_columns = ("n_users", "n_rows", "n_books")
    return histogram.withColumns(
        {c: F.coalesce(F.sum(c).over(above_threshold), F.lit(0)) for c in count_columns}
    )


def monthly_reach(log: DataFrame) -> DataFrame:
    """Estimate distinct users and books per UTC month and cumulatively, in one HyperLogLog pass."""
    monthly_sketches = (
        filter_valid_reads(log)
        .filter(F.col("updated_at").isNotNull())
        .groupBy(utc_month("updated_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
            F.hll_sketch_agg("book_id", SKETCH_BITS).alias("books"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    cumulative_window = Window.orderBy("month_start")
    return monthly_sketches.select(
        "month_start",
        "n_rows",
        _estimate_distinct_count(F.col("users")).alias("n_users"),
        _estimate_distinct_count(F.col("books")).alias("n_books"),
        _estimate_distinct_count(
            F.hll_union_agg("users").over(cumulative_window)
        ).alias("users_to_date"),
        _estimate_distinct_count(
            F.hll_union_agg("books").over(cumulative_window)
        ).alias("books_to_date"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Return a deterministic distinct count estimate from ``sketch``.

    Merging the sketch with itself discards its running estimate, which depends on row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
