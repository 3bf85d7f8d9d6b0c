import pytest

from nextshelf.llm.corpus import EOS_TOKEN_ID, ID_TOKENIZER, tokenizer_file
from nextshelf.llm.token_store import read_token_range, write_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a token store and return its directory and all of its token ids in order."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *(prose(seed, 20) for seed in range(200))])
    )
    rows = (
        write_tokens(docs, store_dir, tokenizer_file(ID_TOKENIZER), EOS_TOKEN_ID)
        .sort("start")
        .collect()
    )
    return store_dir, [token for row in rows for token in row.ids]


@pytest.mark.parametrize(
    "start, stop",
    [(0, 1), (0, 0), (70, 73), (500, 4_000), (9, 3), (0, 2**40), (2**40, 2**41)],
)
def test_token_range_matches_slice_of_all_ids(spark, store, start, stop):
    store_dir, ids = store
    rows = read_token_range(spark, store_dir, start, stop).sort("start").collect()
    assert [token for row in rows for token in row.ids] == ids[start:stop]
    assert all(row.ids == ids[row.start : row.start + row.n_tokens] for row in rows)


def test_short_range_scans_only_matching_shard(spark, store):
    range_df = read_token_range(spark, store[0], 3_000, 3_001)
    assert len(range_df.collect()) == 1
    scan = range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 50
