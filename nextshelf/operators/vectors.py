"""Filtering, normalization and augmentation of vector tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.vectors import (
    append_coordinate,
    is_zero,
    norm,
    squared_norm,
    l2_normalize,
)
from nextshelf.model import Vectors
from nextshelf.operators.joins import lookup_join


def subset_vectors(vectors: Vectors, df: DataFrame) -> Vectors:
    """Return the vectors for the distinct ids in ``df``."""
    ids_df = df.select(vectors.key).distinct()
    return vectors.with_table(vectors.table.join(ids_df, vectors.key, "left_semi"))


def filter_known_ids(vectors: Vectors, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose id has a vector."""
    return lookup_join(df, vectors.for_join(), vectors.key, "left_semi")


def filter_unknown_ids(vectors: Vectors, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose id has no vector."""
    return lookup_join(df, vectors.for_join(), vectors.key, "left_anti")


def with_norms(vectors: Vectors) -> DataFrame:
    """Return the vector table with each vector's L2 norm in a ``norm`` column."""
    return vectors.table.withColumn("norm", norm("features"))


def normalize_vectors(vectors: Vectors) -> Vectors:
    """L2-normalize vectors so inner products equal cosine similarities. Zero vectors stay zero."""
    return vectors.with_table(
        vectors.table.select(vectors.key, l2_normalize("features").alias("features"))
    )


def normalize_nonzero_vectors(vectors: Vectors) -> Vectors:
    """Drop zero vectors, which have no direction, and L2-normalize the rest."""
    return normalize_vectors(
        vectors.with_table(vectors.table.filter(~is_zero("features")))
    )


def max_squared_norm(vectors: Vectors) -> Column:
    """Return the maximum squared norm as a scalar subquery, usable in any other DataFrame."""
    return vectors.table.agg(F.max(squared_norm("features"))).scalar()


def augment_items(items: Vectors, max_sq_norm: Column | None = None) -> DataFrame:
    """Add ``norm`` and ``augmented``, the vector padded with one coordinate to the maximum norm.

    With equal norms, cosine similarity and inner product rank identically (Bachrach et al., 2014).
    """
    if max_sq_norm is None:
        max_sq_norm = max_squared_norm(items)
    padding = F.sqrt(F.greatest(max_sq_norm - F.col("square"), F.lit(0.0)))
    return (
        items.table.withColumn("square", squared_norm("features"))
        .withColumns(
            {
                "norm": F.sqrt("square"),
                "augmented": append_coordinate("features", padding),
            }
        )
        .drop("square")
    )


def augment_queries(queries: Vectors) -> DataFrame:
    """Add ``norm`` and ``augmented``, the vector with a zero appended to cancel item padding."""
    return with_norms(queries).withColumn(
        "augmented", append_coordinate("features", F.lit(0.0))
    )
