"""Parquet table I/O: reads with schema validation, and writes that return the written table."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import NumericType, StructType

from nextshelf.concurrency import map_concurrently
from nextshelf.sources import files
from nextshelf.sources.versions import VersionedOutput, resolve_data_path

RATING_COLUMNS = ("user_id", "book_id", "rating")
LOG_COLUMNS = ("user_id", "book_id", "is_read", "rating")
NUMERIC_COLUMNS = ("is_read", "rating")


class SchemaError(ValueError):
    """A required column is missing from an input table or has the wrong type."""


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return the physical path or glob of a table's current files."""
    resolved = resolve_data_path(spark, path)
    if not files.glob_names(spark, resolved):
        raise FileNotFoundError(f"there is no table at {path}")
    return resolved


def read_table(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a plain or versioned Parquet table and validate its ``required_columns``."""
    df = spark.read.parquet(resolve_table_path(spark, path))
    types = {field.name: field.dataType for field in df.schema}
    if missing := [name for name in required_columns if name not in types]:
        raise SchemaError(f"{path} lacks the column(s) {', '.join(missing)}")
    for name in required_columns:
        if name in NUMERIC_COLUMNS and not isinstance(types[name], NumericType):
            raise SchemaError(
                f"{path}: {name} must be numeric, not {types[name].simpleString()}"
            )
    return df


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read an interaction log: ids of any type, a read flag, a rating and any extra columns."""
    return read_table(spark, path, LOG_COLUMNS)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings for training or scoring. The ``is_read`` column is not required."""
    return read_table(spark, path, RATING_COLUMNS)


def table_fingerprint(spark: SparkSession, path: str) -> list[str]:
    return files.fingerprint(spark, resolve_data_path(spark, path))


def create_report(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small metrics DataFrame with the given schema and one row per model or method."""
    schema = StructType.fromDDL(schema_ddl)
    values = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(values), schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_with_metrics(
    df: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``write_table``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return write_table(df.observe(observation, *metric_columns), path), observation.get


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write new tables concurrently under their names; return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    written = map_concurrently(
        spark, lambda n: write_table(tables[n], table_path(folder, n)), tables
    )
    return dict(zip(tables, written))


def publish_table(df: DataFrame, folder: str, **notes) -> DataFrame:
    """Publish ``df`` as a new version of an output folder, superseding any previous version."""
    with VersionedOutput(df.sparkSession, folder).publish(**notes) as version:
        return write_table(df, version.path)


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str, **notes
) -> dict[str, DataFrame]:
    """Atomically publish several tables as a new version of an output folder."""
    spark = next(iter(tables.values())).sparkSession
    with VersionedOutput(spark, folder).publish(**notes) as version:
        return write_tables(tables, version.path)
