"""Queries that run streaming jobs over all available feed data and return their final tables."""

from pyspark.sql import DataFrame, SparkSession

from nextshelf.queries.dataset import Dataset
from nextshelf.queries.shared_sql import (
    ACTIVE,
    DEDUPLICATED_EVENTS,
    READ,
    SPLIT,
    STATUS,
    VECTORS,
)
from nextshelf.streaming.landing import IngestFeed, RouteSplits
from nextshelf.streaming.learning import RefreshModel, RefreshRecommendations
from nextshelf.streaming.monitors import (
    BookRatings,
    DailyError,
    NewlyActiveUsers,
    TrendingBooks,
)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated events, separating valid from invalid; return all with their status."""
    dataset = Dataset(spark, data_dir)
    return IngestFeed(spark, dataset.new_output()).catch_up(dataset.feed_stream)


STREAM_INGEST_FEED_SQL = (
    f"WITH {DEDUPLICATED_EVENTS} SELECT *, {STATUS} AS status FROM events_once"
)


def stream_route_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append active users' events to train, validation or test using the batch split rules."""
    dataset = Dataset(spark, data_dir)
    return RouteSplits(spark, dataset.new_output(), dataset.log).catch_up(
        dataset.feed_stream
    )


STREAM_ROUTE_SPLITS_SQL = f"""
WITH {DEDUPLICATED_EVENTS}, {ACTIVE}
SELECT event_id, user_id, book_id, rating, {SPLIT} AS split
FROM events_once JOIN active USING (user_id) WHERE {READ}"""


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who become eligible for training by exceeding 30 books read during the feed."""
    dataset = Dataset(spark, data_dir)
    return NewlyActiveUsers(spark, dataset.new_output(), dataset.log).catch_up(
        dataset.feed_stream
    )


STREAM_ACTIVE_USERS_SQL = f"""
WITH first_reads AS (
    SELECT user_id, book_id, bool_or(logged_at IS NULL) AS in_log, min(logged_at) AS read_at,
           row_number() OVER (PARTITION BY user_id ORDER BY in_log DESC, read_at) AS nth
    FROM (FROM interactions UNION ALL BY NAME FROM interaction_feed)
    WHERE {READ} GROUP BY user_id, book_id)
SELECT user_id, count(*) FILTER (in_log) AS n_before, count(*) AS n_books,
       any_value(read_at) FILTER (nth = 31) AS activated_at
FROM first_reads GROUP BY user_id HAVING n_before <= 30 AND n_books > 30"""


def stream_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's reader count and mean rating from the latest event per user and book."""
    dataset = Dataset(spark, data_dir)
    return BookRatings(spark, dataset.new_output()).catch_up(dataset.feed_stream)


STREAM_BOOK_RATINGS_SQL = """
SELECT book_id, count(*) AS n_users, count(*) FILTER (is_read = 1) AS n_readers,
       count(*) FILTER (is_read = 1 AND rating BETWEEN 1 AND 5) AS n_rated,
       avg(rating) FILTER (is_read = 1 AND rating BETWEEN 1 AND 5) AS mean_rating
FROM (FROM interaction_feed WHERE user_id IS NOT NULL AND book_id IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY user_id, book_id ORDER BY updated_at DESC, event_id DESC) = 1)
GROUP BY book_id"""


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's daily RMSE and cold-start event counts to decide when to retrain."""
    dataset = Dataset(spark, data_dir)
    return DailyError(spark, dataset.new_output(), dataset.model).catch_up(
        dataset.feed_stream
    )


STREAM_DAILY_ERROR_SQL = f"""
WITH {DEDUPLICATED_EVENTS}, {VECTORS}
SELECT make_timestamp(epoch_us(logged_at))::DATE AS logged_day, count(*) AS n_events,
       count(*) FILTER (u IS NULL) AS n_cold_user, count(*) FILTER (b IS NULL) AS n_cold_book,
       count(list_dot_product(u, b)) AS n_scored,
       sqrt(avg((list_dot_product(u, b) - rating) ** 2)) AS rmse
FROM events_once LEFT JOIN users USING (user_id) LEFT JOIN books USING (book_id)
WHERE {READ} AND rating IS NOT NULL GROUP BY logged_day"""


def stream_trending_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-read books per 7-day sliding window, a fallback for cold-start users."""
    dataset = Dataset(spark, data_dir)
    return TrendingBooks(spark, dataset.new_output()).catch_up(dataset.feed_stream)


STREAM_TRENDING_BOOKS_SQL = f"""
WITH counted AS (
    SELECT to_timestamp((floor(epoch(updated_at) / 86400) - back) * 86400) AS window_start,
           book_id, count(DISTINCT user_id) AS n_readers
    FROM interaction_feed, range(7) days(back)
    WHERE {READ} AND epoch_us(logged_at) - epoch_us(updated_at) <= 72 * 3600000000
    GROUP BY window_start, book_id)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_readers DESC, book_id)::INT AS rank,
       book_id, n_readers
FROM counted QUALIFY rank <= 10"""


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the top ten books for each user with new ratings, keeping book vectors fixed."""
    dataset = Dataset(spark, data_dir)
    job = RefreshRecommendations(
        spark, dataset.new_output(), dataset.log, dataset.books
    )
    return job.catch_up(dataset.feed_stream)


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved model's user and book vectors from the feed and return the latest ones."""
    dataset = Dataset(spark, data_dir)
    return RefreshModel(
        spark, dataset.new_output(), dataset.log, dataset.model
    ).catch_up(dataset.feed_stream)
