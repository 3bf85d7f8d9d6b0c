"""Join and partitioning helpers that handle key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from nextshelf.limits import BROADCAST_ROWS, GROUP_ROWS, task_count
from nextshelf.sources.scratch import ScratchTable

TASK_WAVES = 4


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key. Null keys never match.

    Spark broadcasts ``lookup`` if it measures it as small. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if neither an input nor the next aggregation shares the
    join's partitioning, which they often do with a plain equi-join on ``key``. A null-safe join is
    partitioned on derived keys that nothing else shares, so AQE can always split it.
    """
    lookup_key = f"_{key}"
    lookup = lookup.withColumnRenamed(key, lookup_key).where(
        F.col(lookup_key).isNotNull()
    )
    if how in ("inner", "left_semi"):
        df = df.where(F.col(key).isNotNull())
    return df.join(lookup, F.col(key).eqNullSafe(F.col(lookup_key)), how).drop(
        lookup_key
    )


def find_hot_keys(df: DataFrame, key: str, n_rows: int) -> ScratchTable | None:
    """Return keys above the group row limit with their ``group_size``, or None if none exist."""
    limit = GROUP_ROWS.of(df.sparkSession)
    if n_rows <= limit:
        return None
    sizes = df.groupBy(key).agg(F.count("*").alias("group_size"))
    hot_keys = ScratchTable(
        sizes.where(F.col("group_size") > limit), n_rows=F.sum("group_size")
    )
    return hot_keys if hot_keys.count else None


def broadcast_if_under_row_limit(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known row count is within the limit."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS.of(df.sparkSession) else df


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for tables of long arrays, which Spark sizes as one element each."""
    return df.hint("merge")


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all tasks before a compute-heavy step on a small input.

    Partitioning on the raw keys is not enough: Spark eliminates that shuffle if an earlier one used
    the same keys, and then coalesces the earlier shuffle's partitions by size.
    """
    return df.repartition(task_count(df.sparkSession), F.xxhash64(*keys))


def repartition_by_group_id(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Partition equal-sized groups by their 0-based id, avoiding skew from hash collisions."""
    max_partitions = TASK_WAVES * task_count(df.sparkSession)
    return df.repartitionById(min(n_groups, max_partitions), group_col)


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames, aliasing columns to avoid ambiguity when they share lineage."""
    aliased_right = right.select(*(F.col(name).alias(name) for name in right.columns))
    return left.groupBy(*keys).cogroup(aliased_right.groupBy(*keys))
