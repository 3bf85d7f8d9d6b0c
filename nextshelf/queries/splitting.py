"""Queries that sample the interaction log and split it into train, validation and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.operators import splits
from nextshelf.operators.interactions import (
    active_users,
    filter_read,
    project_ratings,
    filter_valid_reads,
    union_interactions,
)
from nextshelf.plans import handover, preparation
from nextshelf.queries.dataset import Dataset
from nextshelf.queries.shared_sql import (
    ACTIVE,
    COHORT_DRAW,
    DEDUPLICATED_EVENTS,
    HOLDOUT_DRAW,
    LOG_FIELDS,
    READ,
    SAMPLE_DRAW,
    SPLIT,
)
from nextshelf.sources.scratch import materialize


def _union_with_split_label(tables: dict[str, DataFrame]) -> DataFrame:
    return union_interactions(
        *(tables[split].withColumn("split", F.lit(split)) for split in splits.SPLITS)
    )


def write_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train, validation and test tables for all active users, and read them back."""
    dataset = Dataset(spark, data_dir)
    splits_df = materialize(
        splits.prepare_splits(dataset.log, splits.SplitRule(fraction=1.0))
    )
    return _union_with_split_label(
        preparation.write_splits(splits_df, dataset.new_output())
    )


WRITE_SPLITS_SQL = f"""
WITH {ACTIVE}
SELECT *, {SPLIT} AS split FROM interactions SEMI JOIN active USING (user_id) WHERE {READ}"""


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish leakage-free splits for a 1% sample of active users and return the written rows."""
    dataset = Dataset(spark, data_dir)
    return _union_with_split_label(
        preparation.prepare(spark, dataset.log_path, dataset.new_output())
    )


PREPARE_SPLITS_SQL = f"{WRITE_SPLITS_SQL} AND {SAMPLE_DRAW} < 0.01"


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish splits to fixed paths, republish with the feed added, and summarize both releases."""
    dataset = Dataset(spark, data_dir)
    paths = dataset.log_path, dataset.val_path, dataset.test_path, dataset.new_output()
    first_release_df, second_release_df = (
        handover.release_splits(spark, *paths, feed_path).select(
            F.lit(release_no).alias("release_no"), "*"
        )
        for release_no, feed_path in ((1, None), (2, dataset.feed_path))
    )
    return first_release_df.union(second_release_df)


PUBLISH_TABLES_SQL = f"""
WITH {DEDUPLICATED_EVENTS},
logged AS (SELECT {LOG_FIELDS} FROM interactions WHERE {READ}),
grown AS (FROM logged UNION ALL SELECT {LOG_FIELDS} FROM events_once WHERE {READ}),
held AS (
    SELECT 'val' AS part, {LOG_FIELDS} FROM val_ratings
    UNION ALL SELECT 'test', {LOG_FIELDS} FROM test_ratings),
released AS (
    SELECT 1 AS number, 'train' AS part, * FROM logged UNION ALL SELECT 1, * FROM held
    UNION ALL SELECT 2, 'train', * FROM grown
    UNION ALL SELECT 2, * FROM held ANTI JOIN grown USING (user_id, book_id))
SELECT release_no, split, count(part) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT book_id) AS n_books, coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM (SELECT unnest([1, 2]) AS release_no, split FROM unnest(['train', 'val', 'test']) t(split))
LEFT JOIN released ON number = release_no AND part = split GROUP BY release_no, split"""


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and books remaining after each preparation stage."""
    return splits.user_funnel(Dataset(spark, data_dir).log)


USER_FUNNEL_SQL = f"""
WITH {ACTIVE}, drawn AS ({PREPARE_SPLITS_SQL}),
staged AS (
    SELECT 'raw' AS reached, user_id, book_id FROM interactions
    UNION ALL SELECT 'read', user_id, book_id FROM interactions WHERE {READ}
    UNION ALL SELECT 'active', user_id, book_id
              FROM interactions SEMI JOIN active USING (user_id) WHERE {READ}
    UNION ALL SELECT 'sample', user_id, book_id FROM drawn
    UNION ALL SELECT split, user_id, book_id FROM drawn)
SELECT stage, count(reached) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books
FROM unnest(['raw', 'read', 'active', 'sample', 'train', 'val', 'test']) stages(stage)
LEFT JOIN staged ON reached = stage GROUP BY stage"""


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all interactions for a deterministic 1% sample of users."""
    dataset = Dataset(spark, data_dir)
    return preparation.write_sample(spark, dataset.log_path, dataset.new_output())


SAMPLE_USERS_SQL = f"SELECT * FROM interactions WHERE {SAMPLE_DRAW} < 0.01"


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign active users to train, validation and test cohorts in a 60/20/20 ratio."""
    cohorts_df = splits.split_users(active_users(Dataset(spark, data_dir).log))
    return cohorts_df.select("user_id", "cohort", "n_rows")


SPLIT_USERS_SQL = f"""
WITH {ACTIVE}
SELECT user_id, CASE WHEN {COHORT_DRAW} < 0.6 THEN 'train' WHEN {COHORT_DRAW} < 0.8 THEN 'val'
                     ELSE 'test' END AS cohort, n_rows
FROM active"""


def holdout_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag about half of each user's books as held out; rows of a user-book pair share a flag."""
    return splits.holdout_per_user(
        project_ratings(filter_valid_reads(Dataset(spark, data_dir).log))
    )


HOLDOUT_PER_USER_SQL = f"""
SELECT user_id, book_id, rating, {HOLDOUT_DRAW} >= 0.5 AS held_out FROM interactions WHERE {READ}"""


def holdout_exact_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out half of each user's books, rounded down, so every user retains training data."""
    return splits.holdout_exact_half(filter_valid_reads(Dataset(spark, data_dir).log))


HOLDOUT_EXACT_HALF_SQL = f"""
SELECT user_id, book_id, count(*) AS n_rows,
       row_number() OVER (PARTITION BY user_id ORDER BY {HOLDOUT_DRAW} DESC, book_id DESC)
           <= count(*) OVER (PARTITION BY user_id) // 2 AS held_out
FROM interactions WHERE {READ} GROUP BY user_id, book_id"""


def holdout_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each active user's books chronologically to evaluate next-item prediction."""
    return splits.holdout_latest(filter_valid_reads(Dataset(spark, data_dir).log))


HOLDOUT_LATEST_SQL = f"""
WITH {ACTIVE},
ordered AS (
    SELECT user_id, book_id, min(updated_at) AS first_read_at,
           row_number() OVER (
               PARTITION BY user_id ORDER BY first_read_at NULLS FIRST, book_id) AS seq
    FROM interactions WHERE {READ} GROUP BY user_id, book_id)
SELECT ordered.*, CASE n_books - seq WHEN 0 THEN 'test' WHEN 1 THEN 'val' ELSE 'train' END AS split
FROM ordered JOIN active USING (user_id)"""


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-book pairs leaked across the train (read interactions), validation and test sets."""
    dataset = Dataset(spark, data_dir)
    return splits.find_leaked_pairs(filter_read(dataset.log), dataset.val, dataset.test)


SPLIT_LEAKAGE_AUDIT_SQL = """
SELECT user_id, book_id, count(*) FILTER (part = 1) AS n_train, count(*) FILTER (part = 2) AS n_val,
       count(*) FILTER (part = 3) AS n_test, count(DISTINCT rating) > 1 AS ratings_differ
FROM (SELECT *, 1 AS part FROM interactions WHERE is_read = 1
      UNION ALL SELECT *, 2 FROM val_ratings UNION ALL SELECT *, 3 FROM test_ratings)
WHERE user_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY user_id, book_id HAVING count(DISTINCT part) > 1"""
