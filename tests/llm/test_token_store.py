from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from nextshelf.llm.corpus import ID_TOKENIZER, tokenizer_file
from nextshelf.llm.kernels import fragments
from nextshelf.llm.token_store import (
    Encoder,
    OrcLayout,
    read_tokens,
    stored_order,
    write_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted

TEXT_FRAGMENTS = [
    *"a Z'sé1.,!|<>\n\t\r\x85\xa0 　à😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(ID_TOKENIZER)


@pytest.fixture(scope="module", params=[ID_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@examples(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_fragment_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.encode(pa.array(texts), 2).to_pylist() == [
        encode_with_eos(tokenizer, t) for t in texts
    ]


def test_fragment_cache_eviction_does_not_change_encoding(encoders, monkeypatch):
    encoder, tokenizer = encoders
    monkeypatch.setattr(fragments, "MEMO_BYTES", 3_000)
    for text in (prose(seed, 60, "abc") for seed in range(10)):
        assert encoder.encode(pa.array([text]), 2).to_pylist() == [
            encode_with_eos(tokenizer, text)
        ]


def test_store_returns_all_token_ids_in_order(spark, tmp_path, path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        *(prose(seed, seed) for seed in range(40)),
    ]
    rows = [*enumerate(texts, -3), (99, "twice"), (99, "twice"), (None, "last")]
    docs = with_conflicting_columns(
        documents(spark, rows[::-1]), "order", "tie", "ids", "shard"
    )
    write_tokens(docs.limit(2), tmp_path, path, end_id=2)
    stored_rows = (
        write_tokens(docs, tmp_path, path, end_id=2).orderBy("start").collect()
    )

    tokenizer = Tokenizer.from_file(str(path))
    ids = [encode_with_eos(tokenizer, text) for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    assert stored_rows == [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, offsets, ids)
    ]
    assert [tokenizer.decode(row.ids[:-1]) for row in stored_rows] == [
        text or "" for _, text in rows
    ]


def test_doc_id_lookup_scans_few_rows_when_stored_in_training_order(
    spark, tmp_path, path
):
    source_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    source_df.orderBy("text").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    layout = OrcLayout(stripe_bytes=50_000)
    store = write_tokens(docs, tmp_path / "store", path, 2, stored_order(), layout)
    ordered_doc_ids = (
        df.select("doc_id").toArrow() for df in (store.sort("start"), docs.sort("text"))
    )
    assert next(ordered_doc_ids)["doc_id"] == next(ordered_doc_ids)["doc_id"]

    shards = [orc.ORCFile(file) for file in Path(tmp_path).glob("store/v*/*.orc")]
    shard_layouts = {
        (s.file_version, s.row_index_stride, s.nstripes > 1) for s in shards
    }
    assert shard_layouts == {("0.12", 1000, True)}

    result_df = read_tokens(spark, tmp_path / "store", doc_ids=[20_000])
    assert [row.doc_id for row in result_df.collect()] == [20_000]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 4_000


def test_empty_input_produces_empty_store(spark, tmp_path, path):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, tmp_path)
    assert (
        collect_sorted(write_tokens(documents(spark, []), tmp_path, path, end_id=2))
        == []
    )
