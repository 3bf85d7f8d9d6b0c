import math
import re
from collections import Counter

import pytest

from nextshelf.llm.quality import (
    LikelihoodRatio,
    QualityRules,
    fit_likelihood_ratio,
    score_quality,
    filter_by_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted

NEUTRAL_MODEL = LikelihoodRatio((0,))
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols, word_chars = len(re.findall("[#*$%&|<>]", text or "")), sum(
        map(len, words)
    )
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def extract_ngrams(text):
    words = split_words(text)
    return [*words, *((word[-2:],) for word in words), *zip(words, words[1:])]


def test_metrics_match_brute_force(spark):
    repeated_phrase = prose(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(2, n) for n in (7, 8, 19, 20)),
        *(f"{repeated_phrase} {prose(3, n)} {repeated_phrase}" for n in (41, 42)),
        *("a " * 8, "a " * 9, "a\n \na\n \nb\na\r\nb", "<b>#1</b> | 5% & $*"),
        f"{prose(4, 40_000)} {prose(4, 5_000)}",
    ]
    scored_df = score_quality(documents(spark, enumerate(texts)), NEUTRAL_MODEL)
    assert collect_by_id(scored_df, *METRIC_COLUMNS) == dict(
        enumerate(map(measures_by_brute_force, texts))
    )
    assert_no_python_or_cross_join(scored_df)


def test_log_ratio_matches_multinomial_reference(spark):
    good_texts = [prose(seed, 80, "ab") for seed in range(6)]
    bad_texts = ["buy!! now!! " * 9, "é | é | b", None]
    trusted_df, raw_df = (
        documents(spark, enumerate(texts))
        for texts in (good_texts[:4], good_texts + bad_texts)
    )
    model = fit_likelihood_ratio(
        trusted_df, raw_df, buckets=250_007, pseudo_count=1, raw_share=0.1
    )
    target, background = (
        Counter(n for t in texts for n in extract_ngrams(t))
        for texts in (good_texts[:4], good_texts + bad_texts)
    )
    scale = target.total() / background.total()
    for doc_id, actual in collect_by_id(
        score_quality(raw_df, model), "log_ratio"
    ).items():
        counts = [
            (target[n], background[n] * scale)
            for n in extract_ngrams((good_texts + bad_texts)[doc_id])
        ]
        log_ratios = [
            math.log((0.9 * observed + 0.1 * expected + 1) / (expected + 1))
            for observed, expected in counts
        ]
        assert actual == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1), abs=0.005
        )


def test_filter_keeps_unseen_good_texts_and_drops_low_quality_texts(spark):
    good_texts = [prose(seed, 150) for seed in range(60)]
    bad_texts = [
        prose(seed, 150).replace(" ", separator)
        for seed, separator in enumerate(("### ", " | ") * 4, 99)
    ]
    docs = documents(spark, enumerate(good_texts + bad_texts))
    model = fit_likelihood_ratio(docs.filter("doc_id < 25"), docs)
    assert sorted(collect_by_id(filter_by_quality(docs, model), "text")) == list(
        range(60)
    )
    assert model == fit_likelihood_ratio(
        docs.filter("doc_id < 25"), docs.repartition(3)
    )


def test_handles_threshold_ties_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, prose(1, 20)), (1, prose(2, 20)), (1, prose(2, 20)), (2, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "N_WORDS", "_fields", "words"
    )
    model = fit_likelihood_ratio(docs.limit(0), docs)
    boundary_rules = QualityRules(min_log_ratio=0.0)
    scored_df = score_quality(docs, model, boundary_rules).select(
        "doc_id", "n_words", "kept"
    )
    assert collect_sorted(scored_df) == [
        (None, 20, True),
        (1, 20, True),
        (1, 20, True),
        (2, 0, False),
    ]
    assert collect_sorted(
        filter_by_quality(docs, model, boundary_rules)
    ) == collect_sorted(docs.filter("text is not null"))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert score_quality(docs, fit_likelihood_ratio(docs, docs)).count() == 0
