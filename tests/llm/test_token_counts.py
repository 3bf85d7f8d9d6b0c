import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from nextshelf.llm.corpus import COUNT_TOKENIZER, tokenizer_file
from nextshelf.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    tokens_in_prefix,
    truncated_to,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aetns ▁é1.;=-\n\r\x00Ａ😀梦",
    " " * 7,
    "<s>",
    "<0x41>",
    "international",
    "ing",
    "Привет",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(COUNT_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter(path.read_bytes())


def counts_by_encoding(tokenizer, text):
    return [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]


@examples(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_prefix_counts_match_sentencepiece(library, counter, texts):
    assert counter.count(pa.array(texts)).to_pylist() == [
        counts_by_encoding(library, t) for t in texts
    ]


def test_counts_all_tokens_in_edge_case_rows(spark, path, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), "ab" * 20_000]),
        (None, "a"),
        *[(9, "b c")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens", "prefix_tokens")
    actual = count_prefix_tokens(docs, path).select("doc_id", "n_tokens").collect()
    assert actual == [
        (doc_id, len(library.encode(text or ""))) for doc_id, text in rows
    ]
    assert count_prefix_tokens(docs.limit(0), path).count() == 0


def test_truncation_and_prefix_lookups_handle_non_monotonic_counts(
    spark, path, library
):
    text = "The internationalisation of 😀 Größe"
    counts = counts_by_encoding(library, text)
    assert counts != sorted(counts)
    counts_df = count_prefix_tokens(documents(spark, [(1, text)]), path)
    budgets = range(counts[-1] + 2)
    longest_prefixes = [
        text[: max(i for i, n in enumerate(counts) if n <= budget)]
        for budget in budgets
    ]
    assert (
        list(counts_df.select(*map(truncated_to, budgets)).first()) == longest_prefixes
    )
    prefix_counts_df = counts_df.select(*map(tokens_in_prefix, (0, 9, 99)))
    assert list(prefix_counts_df.first()) == [0, counts[9], counts[-1]]
