from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nextshelf.llm.corpus import ID_TOKENIZER, tokenizer_file
from nextshelf.llm.token_store import read_tokens
from nextshelf.sources.tables import write_table, write_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted

BENCHMARK_ITEM = prose(999, 30)
CLEAN_DOCS = [
    (i, prose(i, 150), None, ("web", "books", None)[i % 3]) for i in range(60)
]
NULL_ID_DOC = (None, prose(500, 150), None, "books")
LOW_QUALITY_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    *((i, prose(i, 150).replace(" ", "### ")) for i in range(110, 115)),
    (120, "again " * 150),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1]),
    (201, replace_words(CLEAN_DOCS[2][1], 70)),
    (None, CLEAN_DOCS[3][1]),
]
CONTAMINATED_DOCS = [
    (
        300,
        f"{prose(300, 80)} {replace_words(BENCHMARK_ITEM, 7, 16, 25)} {prose(301, 20_000)}",
    )
]


def write_corpus(spark, data_dir, rows):
    conflicting_columns = (
        "kept",
        "key",
        "_key",
        "overlaps",
        "size",
        "position",
        "_position",
        "ids",
        "quality",
    )
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, rows), *conflicting_columns
        ),
        "labels": make_dataframe(
            spark,
            [(None, 1), *((i % 30, 1) for i in range(40))],
            "doc_id long, quality int",
        ),
        "benchmark": make_dataframe(
            spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
        ),
    }
    return write_tables(tables, str(data_dir))["documents"]


def counted(rows):
    return Counter(tuple(row[:2]) for row in rows)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    return str(data_dir), write_corpus(
        spark,
        data_dir,
        [
            *CLEAN_DOCS,
            NULL_ID_DOC,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
        ],
    )


@pytest.fixture(scope="module")
def after(spark, corpus, tmp_path_factory):
    """Return the materialized output of each pipeline stage, keyed by stage name."""
    (data_dir, docs), stage_outputs = corpus, {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp(name) / "rows")
        docs = stage_outputs[name] = write_table(stage(spark, docs, data_dir), path)
    return stage_outputs


def test_each_filter_stage_drops_only_expected_documents(corpus, after):
    assert counted(after["quality_rules"].collect()) == counted(
        [*CLEAN_DOCS, NULL_ID_DOC, *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
    )
    assert counted(after["near_duplicates"].collect()) == counted(
        [*CLEAN_DOCS, NULL_ID_DOC, *CONTAMINATED_DOCS]
    )
    assert counted(after["decontamination"].collect()) == counted(
        [*CLEAN_DOCS, NULL_ID_DOC]
    )
    assert all(df.dtypes == corpus[1].dtypes for df in list(after.values())[:-1])


def test_source_mixing_produces_expected_counts(after):
    source_counts = Counter(row.source for row in after["source_mixing"].collect())
    assert (
        source_counts["books"] == 10
        and source_counts["web"] == 20
        and source_counts[None] in (30, 31)
    )


def test_pipeline_writes_mix_in_training_order(spark, corpus, after, tmp_path):
    output_df = corpus_pipeline.run(spark, corpus[0], str(tmp_path))
    assert collect_sorted(output_df) == collect_sorted(after["token_output"])
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(str(tokenizer_file(ID_TOKENIZER)))
    sequence = corpus_pipeline.mix_sources(
        spark, after["decontamination"], corpus[0]
    ).collect()
    assert [(r.doc_id, tokenizer.decode(r.ids[:-1])) for r in stored_rows] == [
        r[:2] for r in sequence
    ]


def test_empty_corpus_produces_empty_token_store(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
