"""Queries that evaluate the saved model and the baselines on the test set."""

from pyspark.sql import DataFrame, SparkSession

from nextshelf.operators import baselines, diagnostics, evaluation
from nextshelf.operators.interactions import filter_read, project_ratings
from nextshelf.operators.recommend import EVALUATED_BOOKS, recommend_subset
from nextshelf.plans.evaluation import evaluate
from nextshelf.queries.dataset import Dataset
from nextshelf.queries.recommending import RECOMMENDED_IDS_SQL
from nextshelf.queries.shared_sql import (
    METRIC_MEANS,
    HELD_OUT_RANKS,
    POPULAR,
    READ,
    SCORED,
    USER_METRICS,
    VECTORS,
)


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return evaluation.model_hits(dataset.model, dataset.test, EVALUATED_BOOKS)


def _mean_metric(metric: str, hits_df: DataFrame) -> DataFrame:
    return hits_df.agg(*evaluation.ranking_means(EVALUATED_BOOKS)).select(
        "n_users", metric
    )


def truth_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's relevant books (the ground truth), with and without duplicates."""
    return evaluation.truth_sets(Dataset(spark, data_dir).test)


TRUTH_SETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT book_id)) AS truth_set,
       list_sort(list(book_id)) AS truth_list, count(DISTINCT book_id) AS n_relevant
FROM test_ratings WHERE rating >= 3 AND book_id IS NOT NULL GROUP BY user_id"""


def truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's relevant books, preserving duplicates."""
    return truth_sets(spark, data_dir).select("user_id", "truth_list")


TRUTH_LISTS_SQL = f"SELECT user_id, truth_list FROM ({TRUTH_SETS_SQL})"


def ranking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each user's top 500 books with their ground truth, for external evaluation tools."""
    dataset = Dataset(spark, data_dir)
    recommendations_df = recommend_subset(dataset.model, dataset.test)
    return evaluation.ranking_pairs(
        recommendations_df, evaluation.truth_sets(dataset.test)
    )


RANKING_PAIRS_SQL = f"""
SELECT user_id, predicted, truth_set AS truth
FROM ({RECOMMENDED_IDS_SQL}) JOIN ({TRUTH_SETS_SQL}) USING (user_id)"""


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error over all test rows that the model can score."""
    dataset = Dataset(spark, data_dir)
    return evaluation.rating_error(dataset.model, dataset.test)


RMSE_SQL = f"""
WITH {VECTORS}, {SCORED}
SELECT count(rating) AS n_scored, sqrt(avg((prediction - rating) ** 2)) AS rmse FROM scored"""


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAP@500, which rewards ranking relevant books first."""
    return _mean_metric("mean_ap", _hits(spark, data_dir))


RANKING_MEANS_SQL = (
    f"WITH {HELD_OUT_RANKS}, {USER_METRICS} SELECT {METRIC_MEANS} FROM user_metrics"
)
MEAN_AVERAGE_PRECISION_SQL = f"SELECT n_users, mean_ap FROM ({RANKING_MEANS_SQL})"


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean NDCG@500: discounted cumulative gain relative to the ideal ranking."""
    return _mean_metric("ndcg", _hits(spark, data_dir))


NDCG_AT_K_SQL = f"SELECT n_users, ndcg FROM ({RANKING_MEANS_SQL})"


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precision@500: the fraction of the top 500 books that are relevant."""
    return _mean_metric("precision_at_k", _hits(spark, data_dir))


PRECISION_AT_K_SQL = f"SELECT n_users, precision_at_k FROM ({RANKING_MEANS_SQL})"


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RMSE, MAP@500, NDCG@500 and precision@500 in a single row."""
    dataset = Dataset(spark, data_dir)
    return evaluate(spark, dataset.test_path, dataset.model_path)


EVALUATE_MODEL_SQL = f"""
SELECT n_scored, n_users, rmse, mean_ap, ndcg, precision_at_k
FROM ({RMSE_SQL}), ({RANKING_MEANS_SQL})"""


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user ranking metrics to identify users with poor recommendations."""
    return evaluation.user_ranking_metrics(_hits(spark, data_dir), EVALUATED_BOOKS)


USER_RANKING_METRICS_SQL = (
    f"WITH {HELD_OUT_RANKS}, {USER_METRICS} SELECT * FROM user_metrics"
)


def metrics_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics at cutoffs from 5 to 500, to help choose how many books to show."""
    return evaluation.metrics_by_cutoff(_hits(spark, data_dir))


METRICS_BY_CUTOFF_SQL = f"""
WITH {HELD_OUT_RANKS}, {USER_METRICS}
SELECT k, count(user_id) AS n_users, avg(ap) AS mean_ap, avg(ndcg) AS ndcg,
       avg(precision_at_k) AS precision_at_k, avg(n_hits / n_relevant) AS recall_at_k,
       avg((n_hits > 0)::INT) AS hit_rate
FROM unnest([5, 10, 50, 100, 500]) cutoffs(k) LEFT JOIN by_cutoff USING (k) GROUP BY k"""


def metrics_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and ranking metrics by user activity level."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.metrics_by_activity(dataset.model, dataset.test, dataset.log)


METRICS_BY_ACTIVITY_SQL = f"""
WITH {HELD_OUT_RANKS}, {USER_METRICS}, {SCORED},
errors AS (
    SELECT user_id, count(*) AS n, sum((prediction - rating) ** 2) AS squared
    FROM scored WHERE rating IS NOT NULL GROUP BY user_id),
bands AS (
    SELECT user_id, (2 ** floor(log2(count(DISTINCT book_id))))::BIGINT AS power
    FROM interactions WHERE {READ} GROUP BY user_id)
SELECT coalesce(power, 0) AS band, sum(n)::BIGINT AS n_scored, sqrt(sum(squared) / sum(n)) AS rmse,
       count(n_hits) AS n_users, avg(precision_at_k) AS precision_at_k,
       avg(n_hits / n_relevant) AS recall_at_k
FROM errors LEFT JOIN bands USING (user_id) LEFT JOIN user_metrics USING (user_id) GROUP BY band"""


def metric_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the ranking metrics to separate gains from noise."""
    return diagnostics.bootstrap_confidence_intervals(
        _hits(spark, data_dir), EVALUATED_BOOKS
    )


def heldout_book_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's relevant test books against the full catalogue."""
    dataset = Dataset(spark, data_dir)
    return evaluation.heldout_book_ranks(dataset.model, dataset.test)


HELDOUT_BOOK_RANKS_SQL = f"""
WITH {HELD_OUT_RANKS}
SELECT user_id, book_id, score, rank::BIGINT AS rank,
       (rank - 1) / (SELECT count(*) FROM books) AS percentile
FROM placed"""


def error_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error by true rating, showing the impact of unrated rows (rating 0)."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.error_by_rating(dataset.model, dataset.test)


ERROR_BY_RATING_SQL = f"""
WITH {VECTORS}, {SCORED},
errors AS (SELECT *, prediction - rating AS miss FROM scored WHERE rating IS NOT NULL)
SELECT rating, count(*) AS n_scored, avg(prediction) AS mean_prediction, avg(abs(miss)) AS mae,
       sqrt(avg(miss ** 2)) AS rmse,
       sum(miss ** 2) / (SELECT nullif(sum(miss ** 2), 0) FROM errors) AS error_share
FROM errors GROUP BY rating"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail prediction error per rating over all read interactions."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.error_quantiles(dataset.model, filter_read(dataset.log))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much holdout data evaluation skips because of cold-start users or books."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.cold_start_report(
        dataset.model, {"val": dataset.val, "test": dataset.test}
    )


COLD_START_REPORT_SQL = f"""
WITH {VECTORS},
held_out AS (SELECT 'val' AS split, * FROM val_ratings UNION ALL SELECT 'test', * FROM test_ratings)
SELECT split,
       CASE WHEN u IS NULL AND b IS NULL THEN 'cold_both' WHEN u IS NULL THEN 'cold_user'
            WHEN b IS NULL THEN 'cold_book' ELSE 'warm' END AS status,
       count(*) AS n_rows, count(*) FILTER (rating >= 3) AS n_relevant,
       count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM held_out LEFT JOIN users USING (user_id) LEFT JOIN books USING (book_id)
GROUP BY split, status"""


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a non-personalized baseline that recommends the 500 most-read books to all users."""
    dataset = Dataset(spark, data_dir)
    return baselines.popularity_baseline(dataset.log, dataset.test)


POPULARITY_BASELINE_SQL = f"""
WITH {POPULAR},
placed AS (
    SELECT DISTINCT user_id, book_id, rank FROM test_ratings LEFT JOIN popular USING (book_id)
    WHERE rating >= 3 AND book_id IS NOT NULL),
{USER_METRICS}
SELECT {METRIC_MEANS} FROM user_metrics"""


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings from the mean plus user and book biases, as a factor model baseline."""
    dataset = Dataset(spark, data_dir)
    return baselines.bias_baseline(
        filter_read(dataset.log), project_ratings(dataset.test)
    )


BIAS_BASELINE_SQL = f"""
WITH train AS (
    SELECT *, avg(rating) OVER () AS m FROM interactions WHERE {READ} AND rating IS NOT NULL),
by_book AS (SELECT book_id, avg(rating - m) AS book_offset FROM train GROUP BY book_id),
by_user AS (
    SELECT user_id, avg(rating - m - book_offset) AS user_offset
    FROM train JOIN by_book USING (book_id) GROUP BY user_id),
guessed AS (
    SELECT *, (SELECT avg(rating) FROM train)
              + coalesce(book_offset, 0) + coalesce(user_offset, 0) AS guess
    FROM test_ratings LEFT JOIN by_book USING (book_id) LEFT JOIN by_user USING (user_id))
SELECT user_id, book_id, rating,
       CASE WHEN guess IS NOT NULL THEN least(5, greatest(1, guess)) END AS prediction
FROM guessed"""
