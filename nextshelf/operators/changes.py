"""Change data capture: derive the current state of each (user, book) pair from its changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.ratings import has_ids

PAIR_KEY = ("user_id", "book_id")
STATE_COLUMNS = ("is_read", "rating", "updated_at", "review_text")


def latest_per_pair(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return the values of each pair's last row when sorted by ``order_cols``, nulls first."""
    latest = F.max(F.struct(*order_cols)).alias("latest")
    return (
        df.filter(has_ids())
        .groupBy(*PAIR_KEY)
        .agg(latest)
        .select(*PAIR_KEY, "latest.*")
    )


def get_latest_records(interactions: DataFrame) -> DataFrame:
    """Return the latest record per pair, breaking ties deterministically on the other columns."""
    latest = latest_per_pair(
        interactions, "updated_at", "is_read", "rating", "review_text"
    )
    return _select_state(
        latest.withColumn("event_id", F.lit(None).cast("long")), F.lit("keep")
    )


def resolve_changes(current: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return the change feed rows to upsert into ``current``, each labelled with its ``action``.

    The latest change wins, with ties broken by the higher event id. Rows from the interaction log
    have no event id, so they lose ties.
    """
    latest_changes = latest_per_pair(
        change_feed, "updated_at", "event_id", "is_read", "rating", "review_text"
    )
    version = F.struct("updated_at", "event_id")
    existing = current.select(
        *PAIR_KEY, version.alias("held_age"), F.col("action").alias("held_action")
    )
    matched = existing.join(
        change_feed.select(*PAIR_KEY).distinct(), list(PAIR_KEY), "left_semi"
    )
    upserts = latest_changes.join(matched, list(PAIR_KEY), "left").filter(
        F.col("held_action").isNull() | (version > F.col("held_age"))
    )
    exists_in_log = F.col("held_action").isin("keep", "update")
    return _select_state(upserts, F.when(exists_in_log, "update").otherwise("insert"))


def _select_state(df: DataFrame, action: Column) -> DataFrame:
    return df.select(*PAIR_KEY, *STATE_COLUMNS, action.alias("action"), "event_id")
