"""Corpus table loading, and settings shared by the reports and the pipeline."""

import os
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.llm.mixing import Curriculum
from nextshelf.llm.quality import LikelihoodRatio, fit_likelihood_ratio
from nextshelf.operators.joins import broadcast_if_under_row_limit
from nextshelf.sources import files
from nextshelf.sources.scratch import materialize
from nextshelf.sources.tables import read_table, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source")

# Tokenizer files for token ids and token counts, and the end-of-document token id.
ID_TOKENIZER = "byte_bpe_50k.json"
COUNT_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2

# A table up to this size may be a single row group, which Spark cannot split across tasks.
ROW_GROUP_BYTES = 128 * 2**20


class Corpus:
    """Lazily loads the ``documents``, ``labels`` (``doc_id``, ``quality``) and ``benchmark``
    (``item_id``, ``text``) tables, each stored as ``NAME.parquet`` in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def documents(self) -> DataFrame:
        return repartition_for_parallelism(self._read("documents", DOCUMENT_COLUMNS))

    @cached_property
    def benchmark(self) -> DataFrame:
        return self._read("benchmark", ("item_id", "text"))

    def quality_model(self, docs: DataFrame) -> LikelihoodRatio:
        """Fit a likelihood ratio model of the ``docs`` labelled high quality against all of them."""
        labels = self._read("labels", ("doc_id", "quality"))
        positive_ids = labels.filter(F.col("quality") == 1).select("doc_id")
        positive_docs = docs.join(
            broadcast_if_under_row_limit(positive_ids, positive_ids.count()),
            "doc_id",
            "left_semi",
        )
        return fit_likelihood_ratio(positive_docs, docs)

    def _read(self, name: str, required_columns: tuple[str, ...]) -> DataFrame:
        return read_table(self.spark, table_path(self.folder, name), required_columns)


def repartition_for_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition and materialize a table of a few small files so that scans can use all cores."""
    spark = docs.sparkSession
    paths = docs.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(paths) >= parallelism
        or sum(files.size_in_bytes(spark, p) for p in paths) > ROW_GROUP_BYTES
    ):
        return docs
    return materialize(docs.repartition(parallelism, "doc_id"))


def tiered_curriculum() -> Curriculum:
    """Build a curriculum whose mean source weights cycle through 1, 2 and 3.

    All sources start with equal weight, and the higher tiers ramp up during training.
    """
    mean_weight = F.col("source_rank") % 3 + 1
    return Curriculum(F.array(F.lit(1), 2 * mean_weight - 1))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name
