"""Publish train, validation and test tables at stable paths for downstream tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.operators.interactions import filter_valid_reads, union_interactions
from nextshelf.operators.splits import exclude_train_pairs
from nextshelf.sources.releases import Releases
from nextshelf.sources.scratch import materialize
from nextshelf.sources.tables import read_interactions, read_table


def release_splits(
    spark: SparkSession,
    log_path: str,
    val_path: str,
    test_path: str,
    output_dir: str,
    feed_path: str | None = None,
) -> DataFrame:
    """Publish ``train``, ``val`` and ``test`` with the log's columns and summarize the output.

    The training set is the log's read interactions. If a feed is given, its deduplicated read
    events are appended and all training pairs are removed from the held-out tables. A release
    depends only on its inputs, never on the previous release, so the job is idempotent.
    """
    train_df = filter_valid_reads(read_interactions(spark, log_path))
    columns = train_df.columns
    val_df, test_df = (
        read_table(spark, path, columns).select(columns)
        for path in (val_path, test_path)
    )
    if feed_path:
        feed_df = read_table(spark, feed_path, ["event_id", *columns])
        events_df = filter_valid_reads(feed_df).select("event_id", *columns).distinct()
        train_df = union_interactions(train_df, events_df.select(columns))
        val_df, test_df = exclude_train_pairs(train_df, val_df, test_df)
    return _summarize_tables(
        Releases(spark, output_dir).publish(
            {"train": train_df, "val": val_df, "test": test_df}
        )
    )


def _summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary row per table, computed eagerly as the next release replaces the data."""
    summaries = (
        df.agg(
            F.lit(split).alias("split"),
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("book_id").alias("n_books"),
            F.coalesce(F.sum("rating"), F.lit(0)).alias("rating_sum"),
        )
        for split, df in tables.items()
    )
    return materialize(union_interactions(*summaries))
