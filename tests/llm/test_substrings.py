import random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from nextshelf.llm.kernels.suffix_automaton import SuffixAutomaton, maximal_spans
from nextshelf.llm.substrings import deduplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, settings, collect_sorted


def remainders_by_brute_force(texts, min_words):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - min_words + 1):
            if (ngram := tuple(words[start : start + min_words])) in seen:
                removed_positions.update(range(start, start + min_words))
            seen.add(ngram)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id] = len(words), len(removed_positions), kept_text
    return results


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_CONF | {"spark.nextshelf.broadcastWords": 1}]
)
def test_deduplicated_texts_match_brute_force(spark, limits):
    passage = prose(1, 150)
    long_text = prose(2, 20_000)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(10 + n, n)}\n{passage} {prose(100 + n, 5)}" for n in range(40)),
        *(" ".join(passage.split()[30 : 30 + n]) for n in (7, 8, 9)),
        *(replace_words(passage, n, 2 * n) for n in range(0, 70, 9)),
        *(passage.upper(), "again " * 500, "tick tock " * 4, "tick tock " * 5),
        *(long_text, replace_words(long_text, *range(0, 20_000, 97))),
        *(" ".join(rng.choices("abc", k=200)) for _ in range(20)),
    ]
    texts = {(37 * i) % 1009 - 500: text for i, text in enumerate(texts)}
    with settings(spark, limits):
        deduplicated_df = deduplicate_substrings(
            documents(spark, texts.items()), min_words=8
        )
        actual = collect_by_id(deduplicated_df, "n_words", "n_removed", "kept_text")
    assert actual == remainders_by_brute_force(texts, 8)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b c z"),
        (4, "a b c"),
        (4, "a b c"),
        (9, "p q r s"),
        (9, "p q r t"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "spans", "_spans", "routes", "kept_text"
    )
    deduplicated_df = deduplicate_substrings(docs, min_words=3)
    assert collect_sorted(deduplicated_df.select("doc_id", "removed")) == [
        (None, [(0, 3)]),
        (4, []),
        (4, []),
        (9, []),
        (9, [(0, 3)]),
    ]
    assert deduplicated_df.columns == [*docs.columns, "n_words", "n_removed", "removed"]
    assert collect_sorted(
        deduplicated_df.filter("doc_id is null").select("kept_text", "_spans")
    ) == [("z", "my _spans")]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).count() == 0


@examples(deadline=None)
@given(
    st.lists(st.text("ab", max_size=12), min_size=1, max_size=4),
    st.booleans(),
    st.data(),
)
def test_matching_statistics_return_longest_earlier_match_lengths(
    texts, is_reference, data
):
    query_idx = data.draw(st.integers(0, len(texts) - 1))
    reference = {
        (i, 0): list(text)
        for i, text in enumerate(texts)
        if i != query_idx or is_reference
    }
    match_lengths = SuffixAutomaton.of(reference).matching_statistics(
        texts[query_idx], (query_idx, 0)
    )
    for end, match_length in enumerate(match_lengths, 1):
        earlier_text = "|".join(
            [*texts[:query_idx], texts[query_idx][: end - 1] * is_reference]
        )
        assert match_length == max(
            n for n in range(end + 1) if texts[query_idx][end - n : end] in earlier_text
        )


def test_only_maximal_matches_become_spans():
    assert list(maximal_spans([1, 2, 3, 4, 3, 0, 1, 2, 1, 2, 3], 3)) == [
        (0, 4),
        (2, 5),
        (8, 11),
    ]
