"""Helpers for assigning document keys and joining results back to document rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.limits import BROADCAST_ROWS
from nextshelf.llm.text import text_digest, text_or_empty
from nextshelf.operators.joins import broadcast_if_under_row_limit, disable_broadcast
from nextshelf.operators.numbering import add_global_row_number
from nextshelf.sources.scratch import ScratchTable


def unused_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while f"_{name}" in existing_names:
        name += "_"
    return f"_{name}"


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, overwriting any column with the same name."""
    temp_col = unused_column_name(docs, "fields")
    with_struct = docs.withColumn(temp_col, struct)
    fields = {
        name: F.col(temp_col)[name]
        for name in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


class KeyedResults:
    """A materialized table with two columns: a join key and an array of results for that key.

    ``load`` measures a row's size as a count of small values, by default the array length. If the
    total is within the broadcast limit, the table is broadcast to avoid shuffling document text.
    Otherwise both sides are shuffled, and adaptive query execution handles the skew caused by
    heavily duplicated documents.
    """

    def __init__(self, results: DataFrame, load: Column | None = None):
        load = F.size(results.columns[1]) if load is None else load
        table = ScratchTable(results, load=F.coalesce(F.sum(load), F.lit(0)))
        can_broadcast = table.measures["load"] <= BROADCAST_ROWS.of(
            results.sparkSession
        )
        self._rows = (
            F.broadcast(table.rows) if can_broadcast else disable_broadcast(table.rows)
        )

    def attach(self, docs: DataFrame, join_key: Column, output_col: str) -> DataFrame:
        """Left join the results to ``docs`` as ``output_col``; unmatched rows get an empty array."""
        key_col = unused_column_name(docs, "found_key")
        result_col = unused_column_name(docs, "found")
        joined = docs.join(
            self._rows.toDF(key_col, result_col), join_key == F.col(key_col), "left"
        )
        return joined.withColumn(output_col, F.coalesce(result_col, F.array())).drop(
            key_col, result_col
        )


@dataclass(frozen=True)
class KeyedCorpus:
    """Documents with a non-null numeric surrogate key in column ``key``, ordered like ``doc_id``.

    Null ids sort last, and different texts with the same id are ordered by digest. Rows share a key
    only if they have the same id and text.
    """

    rows: DataFrame
    key: str
    n_bytes: int
    has_repeats: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "KeyedCorpus":
        key_col = unused_column_name(docs, "key")
        n_rows, n_ids, n_bytes = docs.agg(
            F.count("*"), F.count_distinct("doc_id"), F.sum(F.octet_length("text"))
        ).first()
        if n_ids == n_rows:
            return cls(
                docs.withColumn(key_col, F.col("doc_id").cast("long")),
                key_col,
                n_bytes or 0,
                False,
            )

        join_col = unused_column_name(docs, "identity")
        natural_key = F.struct(
            F.isnull("doc_id").alias("last"),
            F.coalesce("doc_id", F.lit(0)).alias("id"),
            text_digest().alias("digest"),
        )
        key_mapping, metrics = add_global_row_number(
            docs.select(natural_key.alias(join_col)).distinct(), [join_col], key_col
        )
        keyed_docs = docs.join(
            broadcast_if_under_row_limit(key_mapping, metrics["count"]),
            natural_key == F.col(join_col),
        )
        return cls(
            keyed_docs.drop(join_col), key_col, n_bytes or 0, metrics["count"] < n_rows
        )

    @property
    def texts(self) -> DataFrame:
        """The ``key``, ``doc_id`` and ``text`` columns, with null text as an empty string."""
        return self.rows.select(
            F.col(self.key).alias("key"), "doc_id", text_or_empty().alias("text")
        )
