"""Run one corpus operator on a folder of tables and publish the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nextshelf.llm.corpus import (
    COUNT_TOKENIZER,
    EOS_TOKEN_ID,
    ID_TOKENIZER,
    Corpus,
    tiered_curriculum,
    tokenizer_file,
)
from nextshelf.llm.credentials import redact_secrets
from nextshelf.llm.decontamination import drop_contaminated
from nextshelf.llm.jaccard import JaccardJoin
from nextshelf.llm.language import identify_languages, train_language_model
from nextshelf.llm.mixing import build_training_sequence
from nextshelf.llm.personal_data import redact_personal_data, train_span_model
from nextshelf.llm.quality import filter_by_quality
from nextshelf.llm.span_examples import generate_synthetic_examples
from nextshelf.llm.substrings import deduplicate_substrings
from nextshelf.llm.token_counts import count_prefix_tokens
from nextshelf.llm.token_store import write_tokens
from nextshelf.sources.tables import publish_table
from nextshelf.sources.versions import resolve_data_path


def quality(corpus: Corpus) -> DataFrame:
    """Keep documents that resemble those labelled as high quality."""
    return filter_by_quality(corpus.documents, corpus.quality_model(corpus.documents))


def near_duplicates(corpus: Corpus) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return JaccardJoin(corpus.documents).one_per_component()


def repeats(corpus: Corpus) -> DataFrame:
    """Add a deduplicated text column, removing long substrings that occur earlier in the corpus."""
    return deduplicate_substrings(corpus.documents)


def decontaminate(corpus: Corpus) -> DataFrame:
    """Drop documents that overlap the benchmark."""
    return drop_contaminated(corpus.documents, corpus.benchmark)


def secrets(corpus: Corpus) -> DataFrame:
    """Redact credentials from each text and record their spans."""
    return _replace_with_redacted_text(redact_secrets(corpus.documents))


def personal_data(corpus: Corpus) -> DataFrame:
    """Redact PII from each text and record its spans."""
    model = train_span_model(generate_synthetic_examples(corpus.spark))
    return _replace_with_redacted_text(redact_personal_data(corpus.documents, model))


def languages(corpus: Corpus) -> DataFrame:
    """Train a language identifier on labelled documents and predict every document's language."""
    return identify_languages(corpus.documents, train_language_model(corpus.documents))


def mix(corpus: Corpus) -> DataFrame:
    """List documents in training order, repeated according to the curriculum."""
    return build_training_sequence(corpus.documents, tiered_curriculum())


def token_counts(corpus: Corpus) -> DataFrame:
    """Add the token count of every prefix of each text."""
    return count_prefix_tokens(corpus.documents, tokenizer_file(COUNT_TOKENIZER))


TABLE_JOBS = (
    quality,
    near_duplicates,
    repeats,
    decontaminate,
    secrets,
    personal_data,
    languages,
    mix,
    token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the resolved data path of its output."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"nextshelf.llm {args.command}").getOrCreate()
    corpus = Corpus(spark, args.corpus)
    if args.command == "token-ids":
        write_tokens(
            corpus.documents, args.output, tokenizer_file(ID_TOKENIZER), EOS_TOKEN_ID
        )
    else:
        publish_table(args.job(corpus), args.output)
    print(resolve_data_path(spark, args.output))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nextshelf.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for job in TABLE_JOBS:
        subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        ).set_defaults(job=job)
    subparsers.add_parser(
        "token-ids", help="Write every text's token ids to an ORC store."
    )
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "corpus", help="the folder with documents, labels and benchmark"
        )
        subparser.add_argument("output", help="the folder to publish the result to")
    return parser


def _replace_with_redacted_text(redacted: DataFrame) -> DataFrame:
    return redacted.withColumn("text", redacted.redacted_text).drop("redacted_text")
