"""Save and load models as folders of four Parquet tables, readable by any Parquet reader."""

from dataclasses import replace
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.concurrency import map_concurrently
from nextshelf.model import FACTOR_SCHEMA, SIDES, FactorModel, Vectors, join_raw_ids
from nextshelf.sources.tables import (
    SchemaError,
    resolve_table_path,
    publish_tables,
    read_table,
    table_path,
)
from nextshelf.sources.versions import VersionedOutput, resolve_data_path

MODEL_TABLES = ("user_index", "book_index", "user_factors", "book_factors")

# Fitted vectors are single precision, but a side with folded-in vectors keeps double precision.
DOUBLE_FACTORS = "id bigint, features array<double>"


def save_model(model: FactorModel, folder: str, **notes) -> FactorModel:
    """Atomically publish all four tables, replacing any previous model; return the saved model."""
    tables = {name: getattr(model, name) for name in MODEL_TABLES}
    return replace(
        model, **publish_tables(tables, folder, fitted_with=model.fitted_with, **notes)
    )


def load_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load a published model, or any folder with the four tables, and count its vectors."""
    data_path = resolve_data_path(spark, folder)
    sides = map_concurrently(
        spark, lambda side: _load_side(spark, data_path, side), SIDES
    )
    indexes, factors, lengths, counts = zip(*sides)
    ranks = set(lengths) - {None}
    if len(ranks) > 1:
        raise SchemaError(
            f"{folder}: user and book vectors differ in length: {sorted(ranks)}"
        )
    version = VersionedOutput(spark, folder).current()
    fitted_with = version.notes.get("fitted_with") if version else None
    return FactorModel(*indexes, *factors, max(ranks, default=1), *counts, fitted_with)


def load_vectors(spark: SparkSession, folder: str, side: str) -> Vectors:
    """Load only the ``user`` or ``book`` vectors of a saved model, keyed by raw id."""
    index, factors, rank, count = _load_side(
        spark, resolve_data_path(spark, folder), side
    )
    return Vectors(join_raw_ids(factors, index), f"{side}_id", rank or 1, count)


def load_dictionary(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """Load only the ``user`` or ``book`` id dictionary of a saved model."""
    return read_table(spark, table_path(folder, f"{side}_index"), ("idx", f"{side}_id"))


def read_mllib_model(
    spark: SparkSession, folder: str, id_type: str = "bigint"
) -> FactorModel:
    """Load a saved MLlib pipeline with three stages: a user indexer, a book indexer and ALS.

    The indexers store ids as strings, so they are cast back to ``id_type``.
    """

    def read_dictionary(stage: int, key: str) -> DataFrame:
        indexer_df = spark.read.parquet(f"{folder}/stages/{stage}_*/data")
        labels = (
            F.col("labels")
            if "labels" in indexer_df.columns
            else F.col("labelsArray")[0]
        )
        entries = indexer_df.select(F.posexplode(labels).alias("idx", key))
        return entries.select(F.col("idx").cast("long"), F.col(key).cast(id_type))

    reader = spark.read.schema(FACTOR_SCHEMA)
    users, books = (
        reader.parquet(f"{folder}/stages/2_*/{side}Factors")
        for side in ("user", "item")
    )
    rank = spark.read.json(f"{folder}/stages/2_*/metadata").first()["rank"]
    return FactorModel(
        read_dictionary(0, "user_id"), read_dictionary(1, "book_id"), users, books, rank
    )


def _load_side(
    spark: SparkSession, folder: str, side: str
) -> tuple[DataFrame, DataFrame, int | None, int]:
    """Return one side's id dictionary, factors, rank (``None`` if empty) and vector count."""
    path = resolve_table_path(spark, table_path(folder, f"{side}_factors"))
    is_double = ("features", "array<double>") in spark.read.parquet(path).dtypes
    factors = spark.read.schema(DOUBLE_FACTORS if is_double else FACTOR_SCHEMA).parquet(
        path
    )
    tasks = lambda: load_dictionary(spark, folder, side), factors.first, factors.count
    index, first_row, count = map_concurrently(spark, call, tasks)
    if first_row and (first_row.id is None or first_row.features is None):
        raise SchemaError(f"{path} must hold the columns {FACTOR_SCHEMA}")
    return index, factors, len(first_row.features) if first_row else None, count
