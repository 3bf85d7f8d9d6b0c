"""Assign row numbers without sorting an entire table or hot key's group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.operators.joins import find_hot_keys, lookup_join
from nextshelf.sources.scratch import ScratchTable

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
ROW_BITS = 33


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    **aggregates: Column,
) -> tuple[DataFrame, dict]:
    """Add a 0-based global row number. ``order_by`` must define a total order with no ties.

    Rows are range-partitioned, sorted and written once, then offset by the sizes of the preceding
    partitions. Also returns the row ``count`` and any ``aggregates``, computed during the write.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    table = ScratchTable(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()),
        last=F.max(partition_id),
        **aggregates,
    )
    if not table.measures["last"]:
        return table.rows, table.measures
    sizes = dict(table.rows.groupBy(partition_id).count().collect())
    starts = accumulate((sizes.get(i, 0) for i in range(max(sizes))), initial=0)
    offsets = ", ".join(f"{start - (i << ROW_BITS)}L" for i, start in enumerate(starts))
    numbered = table.rows.withColumn(
        output_col, F.col(output_col) + F.expr(f"array({offsets})")[partition_id]
    )
    return numbered, table.measures


def add_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each non-null ``key``, and ``group_size``.

    Groups within the row limit use a window function. Larger ones are range-sorted across tasks.
    """
    table = ScratchTable(df)
    hot_keys = find_hot_keys(table.rows, key, table.count)
    if hot_keys is None:
        return _add_window_row_number(table.rows, key, order_by)

    numbered, _ = add_global_row_number(
        lookup_join(table.rows, hot_keys.rows, key), [key, *order_by], "place"
    )
    starts = numbered.groupBy(key).agg(F.min("place").alias("start"))
    skewed_df = lookup_join(numbered, starts, key).withColumn(
        "place", F.col("place") - F.col("start") + 1
    )
    unskewed_df = _add_window_row_number(
        lookup_join(table.rows, hot_keys.rows, key, "left_anti"), key, order_by
    )
    return unskewed_df.unionByName(skewed_df.drop("start"))


def _add_window_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    window = Window.partitionBy(key)
    return df.select(
        "*",
        F.row_number().over(window.orderBy(*order_by)).cast("long").alias("place"),
        F.count("*").over(window).alias("group_size"),
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark limits each group to ``k`` rows before the shuffle, so hot keys do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
