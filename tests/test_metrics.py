import math

import numpy as np
import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql import functions as F

from nextshelf.functions import metrics
from nextshelf.operators import diagnostics, evaluation, profiles
from nextshelf.queries import quality
from nextshelf.queries.shared_sql import VECTORS
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_model,
    run_sql,
    collect_sorted,
)

PAIRS = [
    (1, [1, 2, 3, 4, 5], [1, 3, 9]),
    (2, [6, 7, 8, 9, 10], [10]),
    (3, [1, 2], [1, 2, 3, 4]),
    (4, [1, 2, 3], []),
    (5, [4, 5, 6], [5, 5]),
    (6, [], [1]),
]
# Expected average precision, NDCG@3 and precision@3 for each row of PAIRS.
EXPECTED = [
    (0.555556, 0.703918, 0.666667),
    (0.2, 0, 0),
    (0.5, 0.765361, 0.666667),
    (0, 0, 0),
    (0.5, 0.630930, 0.333333),
    (0, 0, 0),
]
HIT_SCHEMA = "user_id bigint, n_relevant bigint, hits array<int>"


@pytest.fixture
def pairs(spark):
    return make_dataframe(
        spark, PAIRS, "user_id int, predicted array<double>, truth array<double>"
    )


@pytest.fixture
def hits(spark, pairs):
    """Return hits per user, adding user 4 manually because they have no relevant pairs."""
    recs_df = pairs.select("user_id", F.col("predicted").alias("book_ids"))
    relevant_df = pairs.select(
        "user_id", F.explode("truth").alias("book_id")
    ).distinct()
    return evaluation.hits_in_lists(recs_df, relevant_df).union(
        make_dataframe(spark, [(4, 0, [])], HIT_SCHEMA)
    )


def test_user_ranking_metrics_match_known_values(hits):
    metrics_df = evaluation.user_ranking_metrics(hits, 3)
    assert np.array(collect_sorted(metrics_df))[:, 3:] == pytest.approx(
        np.array(EXPECTED), abs=1e-6
    )


@pytest.mark.parametrize("case", range(5))
def test_evaluate_per_user_matches_known_values(spark, case):
    user, predicted, truth = PAIRS[case]
    scores = {book: [-9.0] for book in range(11)} | {
        b: [-i] for i, b in enumerate(predicted)
    }
    ratings = [(user, 0, 1), (user, 0, 2), *((user, book, 4) for book in truth)]
    holdout_df = make_dataframe(
        spark, ratings, "user_id bigint, book_id bigint, rating int"
    )
    per_user_df = evaluation.evaluate_per_user(
        make_model(spark, {user: [1]}, scores), holdout_df, len(predicted)
    )
    error, *metric_values = per_user_df.select(
        "squared_error", *evaluation.ranking_metrics(3).values()
    ).first()
    assert metric_values == pytest.approx(EXPECTED[case], abs=1e-6)
    assert error == pytest.approx(
        sum((scores[book][0] - rating) ** 2 for _, book, rating in ratings)
    )


def test_mean_ranking_metrics_match_mllib(pairs, hits):
    means = hits.agg(*evaluation.ranking_means(3)).first()
    evaluator = RankingEvaluator(predictionCol="predicted", labelCol="truth", k=3)
    metric_names = ("meanAveragePrecision", "ndcgAtK", "precisionAtK")
    assert means[1:] == pytest.approx(
        [evaluator.setMetricName(name).evaluate(pairs) for name in metric_names]
    )


def test_rmse_skips_null_ratings(spark):
    df = make_dataframe(
        spark, [(5, 4), (3, 3), (1, 3), (None, 9)], "rating int, prediction double"
    )
    assert df.agg(metrics.rmse()).first()[0] == pytest.approx(math.sqrt(5 / 3))


@pytest.mark.parametrize("n_users", [1, 12, 10_000])
def test_confidence_intervals_match_reference_bootstrap(spark, n_users):
    rng = np.random.default_rng(3)
    n_hits = rng.binomial(5, 0.3, n_users)
    rows = [(user, 5, list(range(1, n + 1))) for user, n in enumerate(n_hits)]
    intervals_df = diagnostics.bootstrap_confidence_intervals(
        make_dataframe(spark, rows, HIT_SCHEMA), 10
    )
    actual = next(
        row for row in intervals_df.collect() if row.metric == "precision_at_k"
    )
    draws = rng.multinomial(
        n_users, np.bincount(n_hits, minlength=6) / n_users, 100_000
    )
    means = draws @ np.arange(6) / 10 / n_users
    assert (actual.n_users, actual.estimate) == (
        n_users,
        pytest.approx(n_hits.mean() / 10),
    )
    expected = np.quantile(means, [0.025, 0.975])
    assert (actual.ci_low, actual.ci_high) == pytest.approx(
        expected, abs=means.std() / 2 + 1e-12
    )


def test_stratum_draw_counts_are_multinomial():
    sizes = np.array([500, 0, 1_500, 3_000, 5_000])
    draws = np.array(
        [diagnostics.stratum_draw_counts(n, sizes, 20_000, 1) for n in range(5)]
    )
    assert (draws.sum(axis=0) == sizes.sum()).all()
    assert draws.mean(axis=1) == pytest.approx(sizes, rel=0.01)
    assert draws.var(axis=1) == pytest.approx(
        sizes * (1 - sizes / sizes.sum()), rel=0.05
    )


def test_metric_confidence_query_matches_reference_bootstrap(spark, sample_dir):
    user_metrics = run_sql(sample_dir, quality.USER_RANKING_METRICS_SQL).to_pandas()
    resamples = np.random.default_rng(0).integers(
        len(user_metrics), size=(20_000, len(user_metrics))
    )
    rows = quality.metric_confidence(spark, sample_dir).collect()
    assert [row.metric for row in rows] == ["mean_ap", "ndcg", "precision_at_k"]
    for row in rows:
        values = user_metrics[row.metric.removeprefix("mean_")].to_numpy()
        means = values[resamples].mean(axis=1)
        assert row.estimate == pytest.approx(values.mean())
        expected = np.quantile(means, [0.025, 0.975])
        assert (row.ci_low, row.ci_high) == pytest.approx(expected, abs=means.std() / 2)


def test_confidence_intervals_are_null_for_empty_input(spark):
    rows = diagnostics.bootstrap_confidence_intervals(
        make_dataframe(spark, [], HIT_SCHEMA), 10
    ).collect()
    assert [row[1:] for row in rows] == [(0, None, None, None)] * 3


def test_approx_error_quantiles_are_within_rank_tolerance(spark, odd_dir):
    errors = run_sql(
        odd_dir,
        f"""WITH {VECTORS}
        SELECT rating, list_sort(list(abs(list_dot_product(u, b) - rating)))
        FROM interactions JOIN users USING (user_id) JOIN books USING (book_id)
        WHERE is_read = 1 AND rating IS NOT NULL GROUP BY rating""",
    )
    errors = dict(zip(*errors.to_pydict().values()))
    rows = quality.approx_error_quantiles(spark, odd_dir).collect()
    assert len(rows) == 3 * len(errors)
    for rating, pct, n, estimate in rows:
        min_rank = max(math.floor((pct - 0.1) / 100 * n), 1)
        max_rank = min(math.ceil((pct + 0.1) / 100 * n) + 1, n)
        assert n == len(errors[rating])
        assert (
            errors[rating][min_rank - 1] - 1e-9
            <= estimate
            <= errors[rating][max_rank - 1] + 1e-9
        )


def test_monthly_reach_ignores_duplicates_and_row_order(spark):
    interactions_df = spark.range(0, 60_000, 1, 1).select(
        F.col("id").alias("user_id"),
        (F.col("id") % 1_501).alias("book_id"),
        F.lit(1).alias("is_read"),
        F.timestamp_seconds(F.col("id") * 100).alias("updated_at"),
    )
    duplicated_df = interactions_df.union(interactions_df).repartition(
        7, F.xxhash64("user_id")
    )
    assert_same_rows(
        *(
            profiles.monthly_reach(df).drop("n_rows")
            for df in (interactions_df, duplicated_df)
        )
    )
