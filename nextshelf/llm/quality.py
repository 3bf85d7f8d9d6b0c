"""Quality filtering based on a text's likelihood ratio between a trusted and a raw corpus.

Unigrams, bigrams and word suffixes are hashed into a fixed number of buckets, and each corpus is
modelled as a multinomial over them (following Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). Fitting is a bounded-size aggregation, and scoring is a projection.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.limits import require_positive_int
from nextshelf.llm.documents import with_struct_fields
from nextshelf.llm.text import WORD_PATTERN, let, text_or_empty, split_words

HASH_BUCKETS = 2**15
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
SUFFIX_CHARS = 2

# Log ratios are quantised to integer multiples of this value (in nats) so their sums are exact.
LOG_RATIO_RESOLUTION = 1e-3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting texts that are short, repetitive or have a low mean log ratio."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.3


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of trusted to raw probability, in units of ``LOG_RATIO_RESOLUTION``."""

    log_ratios: tuple[int, ...]

    def mean_over(self, tokens: Column, bigrams: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, given its words and bigram hashes."""
        lookup_table = F.split(F.lit(" ".join(map(str, self.log_ratios))), " ").cast(
            "array<long>"
        )

        def get_log_ratio(ngram: Column) -> Column:
            return lookup_table[F.pmod(ngram, len(self.log_ratios))]

        total = F.aggregate(
            bigrams,
            F.lit(0).cast("long"),
            lambda acc, bigram: acc + get_log_ratio(bigram),
        )
        total = F.aggregate(
            tokens,
            total,
            lambda acc, w: sum(map(get_log_ratio, _hash_word_ngrams(w)), acc),
        )
        return (
            total
            * LOG_RATIO_RESOLUTION
            / F.greatest(2 * F.size(tokens) + F.size(bigrams), F.lit(1))
        )


def fit_likelihood_ratio(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = HASH_BUCKETS,
    pseudo_count: float = 5.0,
    raw_share: float = 0.05,
) -> LikelihoodRatio:
    """Fit per-bucket log ratios from the n-gram counts of both corpora.

    Raw counts are scaled to the trusted total before ``pseudo_count`` is added to both, so rare
    buckets are smoothed towards 0. The target distribution is interpolated with the raw one using
    weight ``raw_share``, which bounds the penalty from any single n-gram. If either corpus has no
    words, all log ratios are 0.
    """
    require_positive_int(buckets, "buckets")
    target, background = (
        _bucket_counts(corpus, buckets) for corpus in (trusted_docs, raw_docs)
    )
    if not target or not background:
        return LikelihoodRatio((0,))
    scale = sum(target.values()) / sum(background.values())

    def compute_log_ratio(bucket: int) -> int:
        expected = background.get(bucket, 0) * scale
        observed = (1 - raw_share) * target.get(bucket, 0) + raw_share * expected
        return round(
            math.log((observed + pseudo_count) / (expected + pseudo_count))
            / LOG_RATIO_RESOLUTION
        )

    return LikelihoodRatio(tuple(map(compute_log_ratio, range(buckets))))


def score_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each text's quality metrics, ``log_ratio``, and the ``base_failed`` and ``kept`` flags.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated 8-gram).

    Each row is scored independently on its full text, so duplicate rows get the same result and
    other columns may be null. Null or empty text has no words and fails. A text exactly at a
    threshold passes. Existing columns with these names are overwritten. Empty input gives empty
    output.
    """
    return with_struct_fields(
        docs,
        let(
            split_words(text_or_empty()),
            lambda tokens: _quality_metrics(tokens, model, rules),
        ),
    )


def filter_by_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    result = let(
        split_words(text_or_empty()),
        lambda tokens: _apply_quality_rules(tokens, model, rules),
    )
    return docs.filter(F.coalesce(result.kept, F.lit(False)))


def _quality_metrics(
    tokens: Column, model: LikelihoodRatio, rules: QualityRules
) -> Column:
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(SYMBOLS)),
        "n_dup_lines": let(lines, _count_duplicates),
    }
    counts = [metric.cast("long").alias(name) for name, metric in metrics.items()]
    fields = ("n_repeat_words", "log_ratio", "base_failed", "kept")
    return let(
        _apply_quality_rules(tokens, model, rules),
        lambda result: F.struct(
            *counts, *(result[name].alias(name) for name in fields)
        ),
    )


def _apply_quality_rules(
    tokens: Column, model: LikelihoodRatio, rules: QualityRules
) -> Column:
    def compute_metrics(bigrams: Column) -> Column:
        windows = let(
            _hash_doubled_windows(bigrams, 2),
            lambda four_grams: _hash_doubled_windows(four_grams, 4),
        )
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            let(windows, _count_words_in_repeats).cast("long").alias("n_repeat_words"),
            model.mean_over(tokens, bigrams).alias("log_ratio"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | is_repetitive
        passed = ~base_failed & (metrics.log_ratio >= rules.min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    return let(let(_hash_doubled_windows(tokens, 1), compute_metrics), apply_thresholds)


def _bucket_counts(docs: DataFrame, buckets: int) -> dict[int, int]:
    """Count n-grams per bucket, exploding before hashing because lambdas do not support codegen."""
    tokenized = docs.select(split_words(text_or_empty()).alias("words"))
    exploded = tokenized.select(
        "words", F.posexplode_outer("words").alias("place", "word")
    )
    word = F.col("word")
    next_word = F.get("words", F.col("place") + 1)
    word_hashes = (F.when(word.isNotNull(), ngram) for ngram in _hash_word_ngrams(word))
    bigram_hash = F.when(next_word.isNotNull(), F.xxhash64(word, next_word))
    ngrams = exploded.select(
        F.explode(F.array(*word_hashes, bigram_hash)).alias("ngram")
    ).dropna()
    return dict(ngrams.groupBy(F.pmod("ngram", buckets)).count().collect())


def _hash_word_ngrams(word: Column) -> tuple[Column, Column]:
    """Hash a word and its suffix. The suffix captures stray symbols even on unseen words."""
    return F.xxhash64(word), F.xxhash64(
        F.lit(0), F.substring(word, -SUFFIX_CHARS, SUFFIX_CHARS)
    )


def _hash_doubled_windows(windows: Column, width: int) -> Column:
    """Hash each sliding window of ``2 * width`` words, given a value per ``width``-word window."""
    n = F.greatest(F.size(windows) - width, F.lit(0))
    halves = F.slice(windows, 1, n), F.slice(windows, width + 1, n)
    return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Most texts have none and skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(
                F.get(sorted_windows, i - 1).hash, F.get(sorted_windows, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda s, i: F.least(F.get(starts, i + 1) - s, window_size)
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    window_size = F.lit(REPEAT_WINDOW)
    indexed_windows = F.transform(
        windows, lambda w, i: F.struct(w.alias("hash"), i.alias("start"))
    )
    n_covered = let(
        let(F.sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, n_covered).otherwise(0)
