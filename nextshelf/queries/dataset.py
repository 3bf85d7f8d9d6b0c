"""Input tables for the queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nextshelf.model import FactorModel, Vectors
from nextshelf.sources.models import load_model, load_vectors
from nextshelf.sources.scratch import ScratchFolder
from nextshelf.sources.tables import (
    LOG_COLUMNS,
    read_interactions,
    read_table,
    table_path,
)
from nextshelf.streaming.feed import read_feed


class Dataset:
    """A directory of lazily loaded ``NAME.parquet`` tables.

    It contains the ``interactions`` log, the held-out ``val_ratings`` and ``test_ratings``, the
    change events in ``interaction_feed``, the handles in ``user_map`` and a saved model's tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.model_path = folder
        self.log_path = table_path(folder, "interactions")
        self.val_path = table_path(folder, "val_ratings")
        self.test_path = table_path(folder, "test_ratings")
        self.feed_path = table_path(folder, "interaction_feed")
        self.user_map_path = table_path(folder, "user_map")

    @cached_property
    def log(self) -> DataFrame:
        return read_interactions(self.spark, self.log_path)

    @cached_property
    def val(self) -> DataFrame:
        return read_interactions(self.spark, self.val_path)

    @cached_property
    def test(self) -> DataFrame:
        return read_interactions(self.spark, self.test_path)

    @cached_property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.feed_path, ("event_id", *LOG_COLUMNS))

    @cached_property
    def feed_stream(self) -> DataFrame:
        return read_feed(self.spark, self.feed_path)

    @cached_property
    def model(self) -> FactorModel:
        return load_model(self.spark, self.model_path)

    @cached_property
    def users(self) -> Vectors:
        return load_vectors(self.spark, self.model_path, "user")

    @cached_property
    def books(self) -> Vectors:
        return load_vectors(self.spark, self.model_path, "book")

    def new_output(self) -> str:
        """Return a new temporary directory for query output, kept until the application exits."""
        return ScratchFolder(self.spark).path
