"""Queries that train and tune models on the interaction log."""

from pyspark.sql import DataFrame, SparkSession

from nextshelf.functions.ratings import has_star_rating
from nextshelf.operators import als, tuning
from nextshelf.operators.interactions import filter_read, project_ratings, training_rows
from nextshelf.operators.predictions import predict_ratings
from nextshelf.operators.recommend import (
    SHOWN_BOOKS,
    explode_recommendations,
    recommend_subset,
)
from nextshelf.plans import evaluation, refitting, serving, training
from nextshelf.queries.dataset import Dataset
from nextshelf.queries.factors import all_vectors, factor_rows


def fit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rank-20 ALS on read interactions and return the raw factors, keyed by model index."""
    matrix = als.RatingMatrix.of(training_rows(Dataset(spark, data_dir).log))
    return factor_rows(als.fit_als(matrix))


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the rank-20 rating model, and return its saved user and book vectors."""
    dataset = Dataset(spark, data_dir)
    model = training.train(spark, dataset.log_path, dataset.new_output())
    return all_vectors(model).withColumnRenamed("n_rows", "n_ratings")


def train_rated_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on star ratings only, to avoid bias from unrated zeros, and predict test ratings."""
    dataset = Dataset(spark, data_dir)
    model = als.train_recommender(filter_read(dataset.log).filter(has_star_rating()))
    return predict_ratings(
        model, project_ratings(dataset.test.filter(has_star_rating()))
    )


def train_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reads as implicit feedback and recommend ten unread books per test user."""
    dataset = Dataset(spark, data_dir)
    reads_df = filter_read(dataset.log)
    model = als.train_recommender(reads_df, als.AlsSettings(rank=10, implicit=True))
    return explode_recommendations(
        recommend_subset(model, dataset.test, SHOWN_BOOKS, seen=reads_df)
    )


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the log keyed by user handle and publish ten books per test user."""
    dataset = Dataset(spark, data_dir)
    return serving.recommend_by_handle(
        spark,
        dataset.log_path,
        dataset.test_path,
        dataset.user_map_path,
        dataset.new_output(),
    )


def train_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preference and popularity weights on validation ratings; recommend ten unread books."""
    dataset = Dataset(spark, data_dir)
    return serving.write_reranked(
        spark,
        dataset.model_path,
        dataset.log_path,
        dataset.val_path,
        dataset.test_path,
        dataset.new_output(),
    )


def prepare_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all active users, train and evaluate, with each stage resumable from saved output."""
    dataset = Dataset(spark, data_dir)
    return evaluation.run_experiment(spark, dataset.log_path, dataset.new_output())


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation error and ranking metrics for 3 ranks by 5 regularization values."""
    dataset = Dataset(spark, data_dir)
    return training.tune(spark, dataset.log_path, dataset.val_path)


def select_refit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit with the best hyperparameters on train plus validation, and predict the test set."""
    dataset = Dataset(spark, data_dir)
    return training.select_and_refit(
        spark,
        dataset.log_path,
        dataset.val_path,
        dataset.test_path,
        dataset.new_output(),
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rating error and its variation across five folds with disjoint user-book pairs."""
    return tuning.cross_validate(training_rows(Dataset(spark, data_dir).log))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and error when training on 1, 5 and 25 percent of the users."""
    dataset = Dataset(spark, data_dir)
    return tuning.learning_curve(training_rows(dataset.log), dataset.val)


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from saved book vectors, tracking loss and train/val error for ten iterations."""
    dataset = Dataset(spark, data_dir)
    return refitting.warm_start_refit(
        spark,
        dataset.log_path,
        dataset.val_path,
        dataset.model_path,
        dataset.new_output(),
    )


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, and publish the new model only if it beats the saved one on the validation set."""
    dataset = Dataset(spark, data_dir)
    return training.promote(
        spark,
        dataset.log_path,
        dataset.val_path,
        dataset.model_path,
        dataset.new_output(),
    )
