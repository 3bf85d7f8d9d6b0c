"""Approximate nearest neighbour (ANN) indexing, search and retrieval benchmarks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.operators import recommend
from nextshelf.operators.joins import lookup_join
from nextshelf.operators.search.index import build_index, load_index
from nextshelf.operators.vectors import subset_vectors
from nextshelf.plans import new_books, retrieval, serving
from nextshelf.queries.dataset import Dataset
from nextshelf.queries.shared_sql import METRIC_MEANS, RANKED, USER_METRICS, VECTORS

NEIGHBOURS = 5


def ann_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a book index; return each book's cell, centroid and cosine similarity to it."""
    dataset = Dataset(spark, data_dir)
    return (
        build_index(dataset.books, dataset.new_output())
        .members()
        .withColumnRenamed("item", "book_id")
    )


def ann_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload an index, then find the five nearest books for each known user."""
    dataset = Dataset(spark, data_dir)
    index_path = dataset.new_output()
    build_index(dataset.model.books, index_path)
    return recommend.find_nearest_books(
        dataset.model.users, load_index(spark, index_path), NEIGHBOURS
    )


def index_new_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's new books to the model and index, then recommend ten books per user."""
    dataset = Dataset(spark, data_dir)
    index_path = dataset.new_output()
    extended_model_path = dataset.new_output()
    build_index(dataset.books, index_path)
    new_books.add_new_books(
        spark, dataset.feed_path, dataset.model_path, index_path, extended_model_path
    )
    recommendations_df = serving.write_recommendations(
        spark, extended_model_path, dataset.new_output(), index_path=index_path
    )
    joined_df = lookup_join(
        recommendations_df, dataset.books.for_join("stored"), "book_id", "left"
    )
    return joined_df.select(
        *recommendations_df.columns, F.isnull("stored").alias("is_new")
    )


def recommend_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 500 books per test user, scoring only books in nearby cells."""
    dataset = Dataset(spark, data_dir)
    user_vectors = subset_vectors(dataset.model.users, dataset.test)
    return recommend.explode_recommendations(
        recommend.recommend_approx(user_vectors, build_index(dataset.model.books))
    )


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten approximate nearest neighbours using an index of user vectors."""
    return recommend.find_similar_vectors(Dataset(spark, data_dir).users, exact=False)


def retrieve_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time exact top-500 retrieval for test users and evaluate it on all their relevant books."""
    dataset = Dataset(spark, data_dir)
    return retrieval.retrieve(spark, dataset.test_path, dataset.model_path, "exact")


EXACT_RETRIEVAL_METRICS_SQL = f"""
WITH {VECTORS}, {RANKED},
placed AS (
    SELECT DISTINCT user_id, book_id, rank
    FROM test_ratings JOIN users USING (user_id) LEFT JOIN ranked USING (user_id, book_id)
    WHERE rating >= 3 AND book_id IS NOT NULL),
{USER_METRICS}
SELECT {METRIC_MEANS} FROM user_metrics"""


def retrieve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time the index build and approximate top-500 retrieval, and evaluate the results."""
    dataset = Dataset(spark, data_dir)
    return retrieval.retrieve(spark, dataset.test_path, dataset.model_path, "approx")


def compare_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runtime, recall and ranking metrics for exact search and three ANN settings."""
    dataset = Dataset(spark, data_dir)
    return retrieval.compare_retrieval(spark, dataset.test_path, dataset.model_path)
