"""Convert raw documents into a store of token ids in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from nextshelf.llm.corpus import (
    EOS_TOKEN_ID,
    ID_TOKENIZER,
    Corpus,
    tiered_curriculum,
    tokenizer_file,
)
from nextshelf.llm.decontamination import drop_contaminated
from nextshelf.llm.documents import unused_column_name
from nextshelf.llm.jaccard import JaccardJoin
from nextshelf.llm.mixing import build_training_sequence
from nextshelf.llm.quality import filter_by_quality
from nextshelf.llm.token_store import stored_order, with_checksums, write_tokens
from nextshelf.sources.scratch import ScratchFolder, prompt_shuffle_cleanup, short_lived
from nextshelf.sources.tables import write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts."""
    return filter_by_quality(docs, Corpus(spark, sf_dir).quality_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on five-word shingles, keeping the smallest id
    (nulls last) per connected component. Texts without words never match and are kept.
    """
    return JaccardJoin(docs).one_per_component()


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times according to the curriculum, in training order.

    Null is treated as a separate source, and texts without words are never sampled.
    """
    position_col = unused_column_name(docs, "position")
    return build_training_sequence(docs, tiered_curriculum(), position_col).drop(
        position_col
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token ids to ORC, preserving the stored order of ``docs``.

    Returns each row's position, length and checksum as read back from the files. A null or empty
    text produces only the EOS token. Without a ``folder``, the store lasts until the application exits.
    """
    folder = folder or ScratchFolder(spark).path
    store = write_tokens(
        docs, folder, tokenizer_file(ID_TOKENIZER), EOS_TOKEN_ID, order=stored_order()
    )
    return with_checksums(store)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, publish the token store to ``folder`` and return its listing.

    Each stage's output is written as Parquet to the shared checkpoint folder and read back, so
    losing an executor does not recompute earlier stages. Only the latest checkpoint is kept.
    """
    *transform_stages, (_, write_store) = STAGES
    docs = Corpus(spark, sf_dir).documents
    previous_checkpoint = None
    for _, stage in transform_stages:
        checkpoint = ScratchFolder(spark)
        with short_lived(spark), prompt_shuffle_cleanup(spark):
            docs = write_table(stage(spark, docs, sf_dir), checkpoint.path)
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
    return write_store(spark, docs, sf_dir, folder)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder to publish the token store to")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    store = run(spark, args.corpus, args.output)
    store.selectExpr("count(*) AS n_readings", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
