"""Model diagnostics: error breakdowns, cold-start coverage and confidence intervals."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions import metrics
from nextshelf.functions.draws import SEED, hash_bucket
from nextshelf.functions.ratings import is_relevant
from nextshelf.model import FactorModel
from nextshelf.operators.evaluation import (
    ranking_metrics,
    evaluation_aggregates,
    evaluate_per_user,
)
from nextshelf.operators.interactions import (
    project_ratings,
    filter_rated,
    filter_valid_reads,
    restrict_to_users,
    union_interactions,
    user_activity,
)
from nextshelf.operators.joins import repartition_by_group_id, lookup_join
from nextshelf.operators.predictions import predict_ratings
from nextshelf.operators.recommend import EVALUATED_BOOKS
from nextshelf.sources.scratch import ScratchTable

PERCENTILES = (50, 90, 99)
# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
READERS_PER_STRATUM = 4_096


def cold_start_report(model: FactorModel, splits: Mapping[str, DataFrame]) -> DataFrame:
    """Count each split's rows by whether their user and book are known to the model."""
    interactions = union_interactions(
        *(
            project_ratings(df).withColumn("split", F.lit(name))
            for name, df in splits.items()
        )
    )
    for vectors, flag_col in ((model.users, "has_user"), (model.books, "has_book")):
        known_ids = vectors.for_join().select(vectors.key, F.lit(True).alias(flag_col))
        interactions = lookup_join(interactions, known_ids, vectors.key, "left")
    status = (
        F.when(F.col("has_user") & F.col("has_book"), "warm")
        .when(F.col("has_book"), "cold_user")
        .when(F.col("has_user"), "cold_book")
        .otherwise("cold_both")
    )
    return (
        interactions.groupBy("split", status.alias("status"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_relevant()).alias("n_relevant"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("book_id").alias("n_books"),
        )
        .withColumn(
            "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split"))
        )
    )


def error_by_rating(model: FactorModel, held_out: DataFrame) -> DataFrame:
    """Compute prediction error per true rating, with each rating's share of total squared error."""
    per_rating = (
        predict_ratings(model, filter_rated(held_out))
        .groupBy("rating")
        .agg(
            F.count("*").alias("n_scored"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg(F.abs(F.col("prediction") - F.col("rating"))).alias("mae"),
            metrics.rmse().alias("rmse"),
            F.sum(metrics.squared_error()).alias("squared_error"),
        )
    )
    # The unpartitioned window is safe: there is only one row per rating value.
    share = F.try_divide(
        "squared_error", F.sum("squared_error").over(Window.partitionBy())
    )
    return per_rating.withColumn("error_share", share).drop("squared_error")


def error_quantiles(
    model: FactorModel, df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the absolute error per true rating using mergeable sketches."""
    error = F.abs(F.col("prediction") - F.col("rating"))
    estimates = F.percentile_approx(
        "error", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        predict_ratings(model, filter_rated(df))
        .select("rating", error.alias("error"))
        .groupBy("rating")
        .agg(F.count("*").alias("n_scored"), estimates.alias("abs_error"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("rating", "n_scored", F.inline(F.arrays_zip("pct", "abs_error")))
        .select("rating", "pct", "n_scored", "abs_error")
    )


def metrics_by_activity(
    model: FactorModel,
    held_out: DataFrame,
    interactions: DataFrame,
    k: int = EVALUATED_BOOKS,
) -> DataFrame:
    """Compute error and ranking metrics per ``band``: books read, floored to a power of two."""
    activity = user_activity(
        restrict_to_users(filter_valid_reads(interactions), held_out)
    )
    band = F.coalesce(F.expr("shiftleft(1L, length(bin(n_books)) - 1)"), F.lit(0))
    ranking_exprs = {
        "precision_at_k": metrics.precision(k),
        "recall_at_k": metrics.recall(k),
    }
    return (
        evaluate_per_user(model, held_out, k)
        .join(activity, "user_id", "left")
        .groupBy(band.alias("band"))
        .agg(*evaluation_aggregates(ranking_exprs))
        .select("band", "n_scored", "rmse", "n_users", *ranking_exprs)
    )


def bootstrap_confidence_intervals(
    hits: DataFrame,
    k: int,
    confidence_level: float = 0.95,
    n_resamples: int = 4_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute bootstrap confidence intervals for the mean ranking metrics of a hit table.

    Users are hash-partitioned into strata of a few thousand, each resampled in its own task. Each
    resample's draws are allocated to strata multinomially, so this is equivalent to the standard
    bootstrap at any scale.
    """
    metric_exprs = ranking_metrics(k)
    metric_names = list(metric_exprs)
    user_metrics = ScratchTable(
        hits.select(
            "user_id", *(expr.alias(name) for name, expr in metric_exprs.items())
        ),
        **{name: F.avg(name) for name in metric_names},
    )

    n_strata = max(1, math.ceil(user_metrics.count / READERS_PER_STRATUM))
    stratified_df = user_metrics.rows.withColumn(
        "stratum", hash_bucket("user_id", n_strata)
    )
    stratum_counts = stratified_df.groupBy("stratum").count().toArrow()
    stratum_sizes = np.bincount(
        stratum_counts["stratum"], stratum_counts["count"], n_strata
    )

    def resample_stratum(key: tuple[pa.Scalar, ...], stratum: pa.Table) -> pa.Table:
        metric_matrix = np.column_stack(
            stratum.sort_by("user_id").select(metric_names).columns
        )
        rng = np.random.default_rng([seed, key[0].as_py()])
        n = len(metric_matrix)
        n_draws = stratum_draw_counts(key[0].as_py(), stratum_sizes, n_resamples, seed)
        sums = [
            np.bincount(rng.integers(n, size=m), minlength=n) @ metric_matrix
            for m in n_draws
        ]
        return pa.table(
            [np.arange(n_resamples), *np.transpose(sums)],
            names=["resample", *metric_names],
        )

    ci_quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    summaries = (
        F.struct(
            F.lit(name).alias("metric"),
            F.lit(user_metrics.count).cast("long").alias("n_users"),
            F.lit(user_metrics.measures[name]).cast("double").alias("estimate"),
            F.percentile(name, ci_quantiles)[0].alias("ci_low"),
            F.percentile(name, ci_quantiles)[1].alias("ci_high"),
        )
        for name in metric_names
    )
    return (
        repartition_by_group_id(stratified_df, "stratum", n_strata)
        .groupBy("stratum")
        .applyInArrow(
            resample_stratum,
            ", ".join(["resample bigint", *(f"{n} double" for n in metric_names)]),
        )
        .groupBy("resample")
        .agg(
            *(
                F.try_divide(F.sum(name), F.lit(user_metrics.count)).alias(name)
                for name in metric_names
            )
        )
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
    )


def stratum_draw_counts(
    stratum: int, stratum_sizes: np.ndarray, n_resamples: int, seed: int
) -> np.ndarray:
    """Return the number of draws allocated to ``stratum`` in each resample.

    The strata are repeatedly bisected, with draws split binomially between the halves. Each split
    has its own deterministic seed, so all tasks get the same result without coordination.
    """
    start = 0
    end = len(stratum_sizes)
    n_draws = np.full(n_resamples, int(stratum_sizes.sum()))
    while end - start > 1:
        middle = (start + end) // 2
        left_fraction = (
            stratum_sizes[start:middle].sum() / stratum_sizes[start:end].sum()
        )
        left_draws = np.random.default_rng([seed, start, end]).binomial(
            n_draws, left_fraction
        )
        if stratum < middle:
            end, n_draws = middle, left_draws
        else:
            start, n_draws = middle, n_draws - left_draws
    return n_draws
