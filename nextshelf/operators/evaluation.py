"""Evaluate predictions and ranked recommendations against held-out ratings.

Ranking metrics are computed from *hit tables*: one ``(user_id, n_relevant, hits)`` row per user, as
described in ``functions.metrics``. They are built from individual user-book pairs, so a user's
relevant books are never collected, and ``hits`` is no longer than the recommendation list.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions import metrics
from nextshelf.functions.ratings import RELEVANCE_THRESHOLD, has_ids, is_relevant
from nextshelf.kernels.ridge import errors_from_shards
from nextshelf.model import FactorModel
from nextshelf.operators.interactions import (
    distinct_pairs,
    filter_relevant,
    filter_rated,
)
from nextshelf.operators.joins import lookup_join, disable_broadcast
from nextshelf.operators.packing import (
    PackedVectors,
    pack_blocks,
    map_blocks_with_shards,
)
from nextshelf.operators.predictions import predict_ratings, join_vectors_and_predict
from nextshelf.operators.recommend import (
    EVALUATED_BOOKS,
    recommend_subset,
    select_recommended_ids,
)
from nextshelf.operators.search.positions import rank_in_catalogue
from nextshelf.operators.vectors import filter_known_ids

CUTOFFS = (5, 10, 50, 100, 500)


def relevant_pairs(df: DataFrame, threshold: float = RELEVANCE_THRESHOLD) -> DataFrame:
    """Return the distinct user-book pairs with at least one relevant rating."""
    return distinct_pairs(filter_relevant(df, threshold))


def truth_sets(df: DataFrame, threshold: float = RELEVANCE_THRESHOLD) -> DataFrame:
    """Collect each user's relevant books into ground-truth arrays, sorted ascending.

    ``truth_set`` is deduplicated; ``truth_list`` has one entry per relevant row. Intended for
    export, since the arrays grow with user activity. The metrics in this module do not use them.
    """
    pair_counts = (
        filter_relevant(df, threshold)
        .filter(has_ids())
        .groupBy("user_id", "book_id")
        .count()
    )
    books = F.sort_array(F.collect_list(F.struct("book_id", "count")))
    repeated_ids = F.transform(
        "books", lambda b: F.array_repeat(b["book_id"], b["count"].cast("int"))
    )
    return (
        pair_counts.groupBy("user_id")
        .agg(books.alias("books"), F.count("*").alias("n_relevant"))
        .select(
            "user_id",
            F.col("books.book_id").alias("truth_set"),
            F.flatten(repeated_ids).alias("truth_list"),
            "n_relevant",
        )
    )


def ranking_pairs(recommendations: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return ``(user_id, predicted, truth)`` for users with recommendations and ground truth."""
    user_truth = ground_truth.select("user_id", F.col("truth_set").alias("truth"))
    return select_recommended_ids(recommendations).join(
        disable_broadcast(user_truth), "user_id"
    )


def rank_in_list() -> Column:
    """Return the 1-based position of ``book_id`` in the ``predicted`` array, or null if absent."""
    return F.nullif(F.array_position("predicted", F.col("book_id")), F.lit(0)).cast(
        "int"
    )


def aggregate_hits(ranked_pairs: DataFrame) -> DataFrame:
    """Build a hit table from distinct relevant pairs with a nullable rank column ``place``."""
    hits = F.sort_array(F.collect_list("place"))
    return ranked_pairs.groupBy("user_id").agg(
        F.count("*").alias("n_relevant"), hits.alias("hits")
    )


def hits_in_lists(recommendations: DataFrame, relevant: DataFrame) -> DataFrame:
    """Build a hit table for users with recommendations and distinct pairs in ``relevant``."""
    joined = lookup_join(
        relevant, disable_broadcast(select_recommended_ids(recommendations)), "user_id"
    )
    return aggregate_hits(joined.select("user_id", rank_in_list().alias("place")))


def model_hits(
    model: FactorModel,
    held_out: DataFrame,
    k: int,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Build a hit table from exact top-k recommendations, ignoring books unknown to the model."""
    known = filter_known_ids(model.books, filter_relevant(held_out, threshold))
    return hits_in_lists(recommend_subset(model, known, k), distinct_pairs(known))


def build_evaluation_pairs(
    held_out: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Aggregate ``held_out`` into model-independent evaluation input: each rated pair's rating
    count, mean and variance, and whether any of its ratings is ``relevant``."""
    return (
        filter_rated(held_out)
        .groupBy("user_id", "book_id")
        .agg(
            F.count("*").alias("n_scored"),
            F.avg("rating").alias("rating"),
            F.var_pop("rating").alias("variance"),
            F.bool_or(is_relevant(threshold)).alias("relevant"),
        )
    )


def evaluate_per_user(
    model: FactorModel,
    held_out: DataFrame,
    k: int,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return ``n_scored``, ``squared_error`` and hit columns for each user with scorable rows."""
    return _evaluate_per_user(model, build_evaluation_pairs(held_out, threshold), k)


def _evaluate_per_user(model: FactorModel, eval_pairs: DataFrame, k: int) -> DataFrame:
    squared_error = F.col("n_scored") * (metrics.squared_error() + F.col("variance"))
    scored = predict_ratings(model, eval_pairs).withColumn(
        "squared_error", squared_error
    )
    recommendations = select_recommended_ids(
        recommend_subset(model, eval_pairs.filter("relevant"), k)
    )
    return (
        lookup_join(scored, disable_broadcast(recommendations), "user_id", "left")
        .withColumn("place", F.when(F.col("relevant"), rank_in_list()))
        .groupBy("user_id")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            F.sum("squared_error").alias("squared_error"),
            F.count_if("relevant").alias("n_relevant"),
            F.sort_array(F.collect_list("place")).alias("hits"),
        )
    )


def ranking_metrics(k: int | Column) -> dict[str, Column]:
    """Return per-user average precision, NDCG and precision, keyed by aggregate metric name."""
    return {
        "mean_ap": metrics.average_precision(),
        "ndcg": metrics.ndcg(k),
        "precision_at_k": metrics.precision(k),
    }


def ranking_means(k: int | Column) -> list[Column]:
    """Return hit table aggregates: ``n_users`` and the unweighted mean of each ranking metric."""
    means = (F.avg(metric).alias(name) for name, metric in ranking_metrics(k).items())
    return [F.count("hits").alias("n_users"), *means]


def evaluation_aggregates(ranking_exprs: dict[str, Column]) -> list[Column]:
    """Return aggregates over per-user results, averaging ``ranking_exprs`` only over users with
    relevant books."""
    has_relevant = F.col("n_relevant") > 0
    return [
        F.coalesce(F.sum("n_scored"), F.lit(0)).alias("n_scored"),
        F.count_if(has_relevant).alias("n_users"),
        F.sqrt(F.sum("squared_error") / F.sum("n_scored")).alias("rmse"),
        *(
            F.avg(F.when(has_relevant, metric)).alias(name)
            for name, metric in ranking_exprs.items()
        ),
    ]


def evaluate_model(
    model: FactorModel,
    held_out: DataFrame,
    k: int = EVALUATED_BOOKS,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return one row with RMSE, MAP, NDCG and precision, excluding rows the model cannot score."""
    return evaluate_on_pairs(model, build_evaluation_pairs(held_out, threshold), k)


def evaluate_on_pairs(model: FactorModel, eval_pairs: DataFrame, k: int) -> DataFrame:
    """Like ``evaluate_model``, but takes ``build_evaluation_pairs`` output shared across models."""
    return _evaluate_per_user(model, eval_pairs, k).agg(
        *evaluation_aggregates(ranking_metrics(k))
    )


def rating_error(model: FactorModel, held_out: DataFrame) -> DataFrame:
    """Return one ``(n_scored, rmse)`` row over the rated rows that the model can score."""
    scored = predict_ratings(model, filter_rated(held_out))
    return scored.agg(F.count("*").alias("n_scored"), metrics.rmse().alias("rmse"))


@contextmanager
def rating_blocks(rated: DataFrame) -> Iterator[DataFrame]:
    """Pack rated rows into cached blocks for reuse across ``rating_error_in_shards`` calls."""
    ratings = rated.select("user_id", "book_id", F.col("rating").cast("double"))
    partition_key = F.struct("user_id", "book_id")
    blocks = pack_blocks(
        ratings, ratings.count(), partition_key, lambda block: block
    ).persist()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def rating_error_in_shards(
    users: PackedVectors, books: PackedVectors, blocks: DataFrame
) -> DataFrame:
    """Like ``rating_error``, but each block streams all shards to avoid shuffling vectors."""
    compute_errors = partial(errors_from_shards, rank=users.rank)
    shards = users.shards.union(books.shards)
    return map_blocks_with_shards(
        blocks, shards, compute_errors, "n_scored bigint, squared_error double"
    ).agg(
        F.coalesce(F.sum("n_scored"), F.lit(0)).alias("n_scored"),
        F.sqrt(F.try_divide(F.sum("squared_error"), F.sum("n_scored"))).alias("rmse"),
    )


def user_ranking_metrics(hits: DataFrame, k: int) -> DataFrame:
    """Compute per-user ranking metrics from a hit table."""
    return hits.select(
        "user_id",
        "n_relevant",
        F.size("hits").cast("long").alias("n_hits"),
        metrics.average_precision().alias("ap"),
        metrics.ndcg(k).alias("ndcg"),
        metrics.precision(k).alias("precision_at_k"),
    )


def metrics_by_cutoff(hits: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Compute mean metrics at each cutoff. ``hits`` must be built with ``k >= max(cutoffs)``."""
    k = F.col("k")
    exploded_cutoffs = F.explode(F.lit(list(cutoffs))).alias("k")
    means = (
        hits.select("*", exploded_cutoffs)
        .withColumn("hits", metrics.hits_at_k(k))
        .groupBy("k")
        .agg(
            *ranking_means(k),
            F.avg(metrics.recall(k)).alias("recall_at_k"),
            F.avg((F.size("hits") > 0).cast("double")).alias("hit_rate"),
        )
    )
    return (
        hits.sparkSession.range(1)
        .select(exploded_cutoffs)
        .join(means, "k", "left")
        .fillna(0, "n_users")
    )


def heldout_book_ranks(
    model: FactorModel, held_out: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Rank each user's relevant held-out books against all books in the model."""
    pairs = join_vectors_and_predict(
        relevant_pairs(held_out, threshold), model.users, model.books
    )
    queries = pairs.select(
        "user_id", "user_vector", "book_id", "book_vector", "prediction"
    )
    queries = queries.toDF("query", "vector", "item", "item_vector", "score")
    return rank_in_catalogue(queries, model.books).select(
        F.col("query").alias("user_id"),
        F.col("item").alias("book_id"),
        "score",
        (F.col("n_ahead") + 1).alias("rank"),
        F.try_divide("n_ahead", "n_items").alias("percentile"),
    )
