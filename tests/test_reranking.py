import numpy as np
import pytest

from nextshelf.operators.reranking import Candidates, Reranker, fit_reranker
from nextshelf.plans.serving import write_reranked
from nextshelf.queries.dataset import Dataset
from nextshelf.queries.fitting import train_reranker
from nextshelf.queries.shared_sql import POPULAR, VECTORS
from tests.support import assert_same_rows, data_folder, make_dataframe, run_sql

UNREAD = f"""
WITH {VECTORS}, {POPULAR},
counted AS (
    SELECT book_id, b, coalesce(n_readers, 0) AS n_readers
    FROM books LEFT JOIN popular USING (book_id)),
scored AS (
    SELECT user_id, book_id, list_dot_product(u, b) AS model_score, n_readers
    FROM (FROM users SEMI JOIN test_ratings USING (user_id)), counted)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY model_score DESC, book_id) AS by_taste,
       row_number() OVER (PARTITION BY user_id ORDER BY n_readers DESC, book_id) AS by_readers
FROM scored ANTI JOIN (FROM interactions WHERE is_read = 1) USING (user_id, book_id)"""

CANDIDATE_COLUMNS = "user_id long, book_id long, model_score double, n_readers long"
RATING_COLUMNS = "user_id long, book_id long, rating int"


def test_candidates_are_top_unread_books_by_score_or_popularity(
    spark, odd_dir, either_plan
):
    data = Dataset(spark, odd_dir)
    expected_sql = f"""
        SELECT user_id, book_id, model_score, n_readers
        FROM ({UNREAD}) WHERE least(by_taste, by_readers) <= 7"""
    candidates_df = Candidates(data.model, data.log, per_source=7).of(data.test)
    assert_same_rows(candidates_df, run_sql(odd_dir, expected_sql))


def test_fit_reranker_recovers_true_logistic_coefficients(spark):
    rng, n = np.random.default_rng(1), 20_000
    scores = rng.normal(3, 1, n)
    reader_counts = rng.integers(0, 50, n)
    is_relevant = rng.logistic(size=n) < 0.5 * scores + np.log1p(reader_counts) - 5
    rows = zip(range(n), range(n), scores.tolist(), reader_counts.tolist())
    ratings_df = make_dataframe(
        spark, [(i, i, 3 if is_relevant[i] else 2) for i in range(n)], RATING_COLUMNS
    )
    reranker = fit_reranker(make_dataframe(spark, rows, CANDIDATE_COLUMNS), ratings_df)
    assert (reranker.taste, reranker.popularity, reranker.intercept) == pytest.approx(
        (0.5, 1, -5), 0.1
    )


@pytest.mark.parametrize("ratings", [[], [(1, 1, None)], [(1, 1, 5), (1, 1, 4)]])
def test_single_class_labels_return_default_reranker(spark, ratings):
    candidates_df = make_dataframe(spark, [(1, 1, 2.0, 3)], CANDIDATE_COLUMNS)
    assert (
        fit_reranker(candidates_df, make_dataframe(spark, ratings, RATING_COLUMNS))
        == Reranker()
    )


def test_reranking_does_not_use_test_ratings(spark, odd_dir, tmp_path):
    data = Dataset(spark, odd_dir)
    user_ids_path = f"{tmp_path}/ids"
    data.test.select("user_id").write.parquet(user_ids_path)
    recs_df = write_reranked(
        spark, odd_dir, data.log_path, data.val_path, user_ids_path, f"{tmp_path}/lists"
    )
    assert_same_rows(recs_df, train_reranker(spark, odd_dir))


def test_empty_input_returns_no_recommendations(spark, empty_dir):
    assert train_reranker(spark, empty_dir).count() == 0


def test_reranker_matches_baseline_hits_and_beats_popularity_on_model_score(spark):
    data_dir = data_folder("sf0.1")
    reranked = (
        train_reranker(spark, data_dir).sort("user_id", "rank").toArrow().to_pandas()
    )
    assert reranked.groupby("user_id").book_id.nunique().eq(10).all()
    assert reranked.groupby("user_id").score.is_monotonic_decreasing.all()

    baselines = run_sql(
        data_dir, f"FROM ({UNREAD}) WHERE least(by_taste, by_readers) <= 10"
    ).to_pandas()
    by_score = baselines[baselines.by_taste <= 10]
    by_popularity = baselines[baselines.by_readers <= 10]
    relevant = "SELECT DISTINCT user_id, book_id FROM test_ratings WHERE rating >= 3"
    relevant = run_sql(data_dir, relevant).drop_null().to_pandas()
    hits, *baseline_hits = (
        len(recs.merge(relevant)) for recs in (reranked, by_score, by_popularity)
    )
    assert set(reranked.user_id) == set(baselines.user_id)
    assert hits >= 0.95 * max(baseline_hits)
    assert reranked.model_score.mean() > by_popularity.model_score.mean()
