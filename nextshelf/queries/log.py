"""Queries that read, filter and combine the interaction log and the holdout tables."""

from pyspark.sql import DataFrame, SparkSession

from nextshelf.operators import interactions
from nextshelf.plans import preparation
from nextshelf.queries.dataset import Dataset
from nextshelf.queries.shared_sql import ACTIVE, LOG_FIELDS, STATUS


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full interaction log and validate that the required columns are present."""
    return Dataset(spark, data_dir).log


READ_INTERACTIONS_SQL = "SELECT * FROM interactions"


def validate_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid interactions separately and return counts by validation status."""
    dataset = Dataset(spark, data_dir)
    return preparation.validate_log(spark, dataset.log_path, dataset.new_output())


VALIDATE_INTERACTIONS_SQL = f"""
SELECT {STATUS} AS status, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books
FROM interactions GROUP BY status"""


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select user, book and rating from the log, pruning the review text from the scan."""
    return interactions.project_ratings(Dataset(spark, data_dir).log)


PROJECT_RATINGS_SQL = "SELECT user_id, book_id, rating FROM interactions"


def filter_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interactions marked as read, including unrated ones."""
    return interactions.filter_read(Dataset(spark, data_dir).log)


FILTER_READ_SQL = "SELECT * FROM interactions WHERE is_read = 1"


def filter_relevant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test rows rated 3 or higher, which count as relevant for ranking."""
    return interactions.filter_relevant(Dataset(spark, data_dir).test)


FILTER_RELEVANT_SQL = "SELECT * FROM test_ratings WHERE rating >= 3"


def binarize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert test ratings to 1.0 if relevant and 0.0 otherwise."""
    ratings_df = interactions.project_ratings(Dataset(spark, data_dir).test)
    return interactions.binarize_ratings(ratings_df)


BINARIZE_RATINGS_SQL = """
SELECT user_id, book_id, coalesce(rating >= 3, false)::DOUBLE AS rating FROM test_ratings"""


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user IDs in the log."""
    return interactions.distinct_users(Dataset(spark, data_dir).log)


DISTINCT_USERS_SQL = (
    "SELECT DISTINCT user_id FROM interactions WHERE user_id IS NOT NULL"
)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct books read per user, flagging users with over 30 books as active."""
    return interactions.user_activity(Dataset(spark, data_dir).log)


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT book_id) FILTER (is_read = 1) AS n_books,
       n_books > 30 AS is_active
FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who read more than 30 books, with counts of their reads and distinct books."""
    return interactions.active_users(Dataset(spark, data_dir).log)


ACTIVE_USERS_SQL = f"WITH {ACTIVE} SELECT * FROM active"


def restrict_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to users present in the validation set."""
    dataset = Dataset(spark, data_dir)
    return interactions.restrict_to_users(dataset.log, dataset.val)


RESTRICT_TO_USERS_SQL = (
    "SELECT * FROM interactions SEMI JOIN val_ratings USING (user_id)"
)


def union_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the log with the validation and test sets, e.g. for a final fit before release."""
    dataset = Dataset(spark, data_dir)
    return interactions.union_interactions(dataset.log, dataset.val, dataset.test)


UNION_INTERACTIONS_SQL = (
    "FROM interactions UNION ALL FROM val_ratings UNION ALL FROM test_ratings"
)


def subtract_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows that are not yet in the log, preserving duplicates."""
    dataset = Dataset(spark, data_dir)
    return interactions.subtract_interactions(
        dataset.feed.drop("event_id", "logged_at"), dataset.log
    )


SUBTRACT_INTERACTIONS_SQL = f"""
SELECT * FROM (SELECT {LOG_FIELDS} FROM interaction_feed) delivered
WHERE NOT EXISTS (SELECT 1 FROM interactions logged WHERE logged IS NOT DISTINCT FROM delivered)"""


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the log's current state and return the latest row per user and book."""
    dataset = Dataset(spark, data_dir)
    return preparation.merge_feed(
        spark, dataset.log_path, dataset.feed_path, dataset.new_output()
    )


MERGE_FEED_SQL = f"""
SELECT {LOG_FIELDS},
       CASE WHEN bool_and(event_id IS NOT NULL) OVER (PARTITION BY user_id, book_id) THEN 'insert'
            WHEN event_id IS NOT NULL THEN 'update' ELSE 'keep' END AS action
FROM (FROM interactions UNION ALL BY NAME FROM interaction_feed)
WHERE user_id IS NOT NULL AND book_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, book_id
    ORDER BY updated_at DESC, event_id DESC, is_read DESC, rating DESC, review_text DESC) = 1"""
