"""Shared test helpers."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextshelf.model import FactorModel, Vectors

# These settings force small tables to use the execution plans meant for very large ones.
LARGE_SCALE_CONF = {
    "spark.nextshelf.broadcastValues": 200,
    "spark.nextshelf.broadcastRows": 25,
    "spark.nextshelf.bucketRows": 10,
    "spark.nextshelf.groupRows": 80,
    "spark.nextshelf.tileVectors": 12,
    "spark.nextshelf.sectionVectors": 100,
    "spark.nextshelf.tilePairs": 2_500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with each ``NAME.parquet`` in ``data_dir`` registered as the view ``NAME``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and tiny floating-point errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _normalized_schema(actual) == _normalized_schema(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or _is_close(got, wanted), f"{got} != {wanted}"


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def load_stored_vectors(model_dir: str, side: str) -> dict[int, np.ndarray]:
    """Load the saved model's vectors, keyed by raw id in ascending order."""
    table = run_sql(
        model_dir,
        f"SELECT {side}_id, features FROM {side}_index JOIN {side}_factors ON idx = id ORDER BY 1",
    )
    return {
        raw_id: np.array(vector) for raw_id, vector in zip(*table.to_pydict().values())
    }


def make_vectors(
    spark: SparkSession, id_col: str, vectors_by_id: dict, rank: int | None = None
) -> Vectors:
    id_type = (
        "string"
        if any(isinstance(raw_id, str) for raw_id in vectors_by_id)
        else "bigint"
    )
    rows = [
        (raw_id, [float(x) for x in vector]) for raw_id, vector in vectors_by_id.items()
    ]
    df = make_dataframe(spark, rows, f"{id_col} {id_type}, features array<double>")
    return Vectors(df, id_col, rank or len(rows[0][1]))


def collect_vectors_by_id(vectors: Vectors) -> dict:
    return {
        raw_id: np.array(vector)
        for raw_id, vector in vectors.named("features").collect()
    }


def make_model(spark: SparkSession, users: dict, books: dict) -> FactorModel:
    """Build a model indexed in reverse raw id order, so confusing indices with ids fails tests."""
    tables = {}
    for side, vectors in (("user", users), ("book", books)):
        index_rows = list(enumerate(sorted(vectors, reverse=True)))
        factors = [
            (idx, [float(x) for x in vectors[raw_id]]) for idx, raw_id in index_rows
        ]
        tables[f"{side}_index"] = make_dataframe(
            spark, index_rows, f"idx bigint, {side}_id bigint"
        )
        tables[f"{side}_factors"] = make_dataframe(
            spark, factors, "id bigint, features array<float>"
        )
    return FactorModel(**tables, rank=len(next(iter(users.values()))))


def make_dataframe(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a small JVM-backed DataFrame, which is much faster to scan than Python rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def top_k_by_brute_force(queries: dict, items: dict, k: int, seen=frozenset()) -> dict:
    """Return the top ``k`` unseen item ids per query, omitting queries with no unseen items."""
    top_k_by_query = {}
    for query, vector in queries.items():
        scored = (
            (-math.fsum(np.multiply(vector, v)), item) for item, v in items.items()
        )
        if top_items := [
            item for _, item in sorted(scored) if (query, item) not in seen
        ][:k]:
            top_k_by_query[query] = top_items
    return top_k_by_query


def ridge_by_brute_force(ratings, fixed_factors: dict, reg: float = 0.05) -> dict:
    """Solve one ridge regression per id from ``(id, other_id, rating)`` rows.

    An ``other_id`` missing from ``fixed_factors`` is treated as a zero vector.
    """
    rank = len(next(iter(fixed_factors.values())))
    rows_by_id = {}
    for key, other_id, rating in ratings:
        rows_by_id.setdefault(key, []).append(
            [*fixed_factors.get(other_id, np.zeros(rank)), rating]
        )
    solutions = {}
    for key, rows in rows_by_id.items():
        y = np.array(rows)[:, :-1]
        r = np.array(rows)[:, -1]
        solutions[key] = np.linalg.solve(y.T @ y + reg * len(r) * np.eye(rank), y.T @ r)
    return solutions
