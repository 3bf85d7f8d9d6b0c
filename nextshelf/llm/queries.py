"""Predefined reports over a directory with ``documents``, ``labels`` and ``benchmark`` tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.llm.corpus import (
    COUNT_TOKENIZER,
    EOS_TOKEN_ID,
    ID_TOKENIZER,
    Corpus,
    tiered_curriculum,
    tokenizer_file,
)
from nextshelf.llm.credentials import scan_secrets
from nextshelf.llm.decontamination import find_overlaps
from nextshelf.llm.jaccard import JaccardJoin, JaccardSimilarity
from nextshelf.llm.language import identify_languages, train_language_model
from nextshelf.llm.mixing import plan_mix
from nextshelf.llm.personal_data import redact_personal_data, train_span_model
from nextshelf.llm.quality import score_quality
from nextshelf.llm.span_examples import generate_synthetic_examples
from nextshelf.llm.substrings import deduplicate_substrings
from nextshelf.llm.text import WORD_PATTERN, format_spans, text_or_empty
from nextshelf.llm.token_counts import max_chars_within_budget, count_prefix_tokens
from nextshelf.llm.token_store import with_checksums, write_tokens
from nextshelf.sources.scratch import ScratchFolder

CONTEXT_TOKENS = 4096


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    similarity = JaccardSimilarity(shingle_words=4, threshold=0.85)
    return JaccardJoin(Corpus(spark, data_dir).documents, similarity).components()


JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i : i + 3], ' ') AS shingle
    FROM texts, generate_series(1, greatest(len(words) - 3, 1)) t(i) WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and training positions, earliest position first."""
    plan = plan_mix(Corpus(spark, data_dir).documents, tiered_curriculum())
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    report = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, matched item count and longest overlap."""
    corpus = Corpus(spark, data_dir)
    return find_overlaps(corpus.documents, corpus.benchmark).select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.size(F.array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        F.coalesce(F.array_max("overlaps.n_equal"), F.lit(0)).alias("longest_overlap"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and flags, using the documents labelled good as the trusted corpus."""
    corpus = Corpus(spark, data_dir)
    scored = score_quality(corpus.documents, corpus.quality_model(corpus.documents))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest of the strong matches."""
    scanned = scan_secrets(Corpus(spark, data_dir).documents)
    strong_spans = F.filter("secrets", lambda span: span.strong)
    doc_spans = scanned.select(
        "doc_id", F.col("secrets").alias("spans"), strong_spans.alias("base")
    )
    return _span_report(doc_spans, ("assign", "access", "hex"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words; report words removed and a digest of the retained text."""
    deduplicated = deduplicate_substrings(
        Corpus(spark, data_dir).documents, min_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS list FROM documents)),
runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = 20 AS is_full
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *, is_full AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS again
    FROM runs),
marked AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC and read back each document's location, length and checksum."""
    docs = Corpus(spark, data_dir).documents
    output_dir = ScratchFolder(spark).path
    return with_checksums(
        write_tokens(docs, output_dir, tokenizer_file(ID_TOKENIZER), EOS_TOKEN_ID)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest of those in standard formats."""
    model = train_span_model(generate_synthetic_examples(spark))
    redacted = redact_personal_data(Corpus(spark, data_dir).documents, model)
    plain_spans = F.filter("personal_data", lambda span: span.plain)
    doc_spans = redacted.select(
        "doc_id", F.col("personal_data").alias("spans"), plain_spans.alias("base")
    )
    return _span_report(doc_spans, ("email", "ip", "card", "phone"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training.

    Documents with a null id are in neither the training set nor the held-out set.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = Corpus(spark, data_dir).documents
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report byte and token counts per document, and how many characters fit the context window."""
    counted = count_prefix_tokens(
        Corpus(spark, data_dir).documents, tokenizer_file(COUNT_TOKENIZER)
    )
    return counted.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        max_chars_within_budget(CONTEXT_TOKENS)
        .cast("long")
        .alias("chars_within_limit"),
    )


def _span_report(doc_spans: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    other_kinds = {kind: F.array_remove("base.kind", kind) for kind in kinds}
    return doc_spans.select(
        "doc_id",
        *(
            (F.size("base") - F.size(other_kinds[k])).cast("long").alias(f"n_{k}")
            for k in kinds
        ),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
