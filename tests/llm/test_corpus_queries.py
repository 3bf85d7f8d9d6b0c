import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nextshelf.llm import queries
from nextshelf.llm.corpus import COUNT_TOKENIZER, ID_TOKENIZER, tokenizer_file
from tests.llm.support import collect_by_id
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def sample(sample_dir):
    join_sql = "SELECT * FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    return run_sql(sample_dir, join_sql).to_pandas()


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL, id="components"
        ),
        pytest.param(
            queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, id="passages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, statement))


def test_quality_verdicts_match_labels(spark, sample_dir, sample):
    pdf = queries.quality_verdicts(spark, sample_dir).toPandas().merge(sample)
    assert pdf.kept[(pdf.quality == 1) & ~pdf.base_failed].all()
    assert pdf.kept[pdf.quality == 0].mean() < 0.05


def test_mix_meets_source_targets_within_tolerance(spark, sample_dir):
    by_source = queries.curriculum_mix(spark, sample_dir).toPandas().groupby("source")
    assert by_source.target.first().sum() == pytest.approx(
        by_source["size"].sum().sum()
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_flags_all_documents_containing_benchmark_items(spark, sample_dir):
    exact_match_sql = (
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    expected_ids = set(run_sql(sample_dir, exact_match_sql)["doc_id"].to_pylist())
    flagged_ids = set(
        collect_by_id(
            queries.benchmark_overlaps(spark, sample_dir).where("contaminated"),
            "n_items",
        )
    )
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.3 * len(expected_ids)
    )


@pytest.mark.parametrize(
    "query, kind, marker",
    [
        (queries.secret_spans, "assign", "token ="),
        (queries.personal_data_spans, "email", "@"),
    ],
)
def test_span_counts_match_reported_spans(
    spark, sample_dir, sample, query, kind, marker
):
    pdf = query(spark, sample_dir).toPandas().merge(sample)
    assert len(pdf) == len(sample)
    assert (pdf[f"n_{kind}"] == pdf.spans.str.count(f"{kind}:")).all()
    assert (pdf[f"n_{kind}"] >= pdf.text.str.count(marker)).all() and pdf[
        f"n_{kind}"
    ].any()
    assert pdf.base_sha256[pdf.spans == ""].nunique() == 1


def test_language_predictions_are_accurate_on_holdout_set(spark, sample_dir, sample):
    pdf = queries.predicted_languages(spark, sample_dir).toPandas().merge(sample)
    assert (
        pdf.held_out == [zlib.crc32(str(i).encode()) % 3 == 1 for i in pdf.doc_id]
    ).all()
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.98


def test_stored_token_ids_match_reference_tokenizer(spark, sample_dir, sample):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(ID_TOKENIZER)))
    offset = 0
    expected = {}
    for doc_id, text in zip(sample.doc_id, sample.text):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected[doc_id], offset = (offset, len(ids), zlib.crc32(ids)), offset + len(
            ids
        )
    stored_df = queries.stored_token_ids(spark, sample_dir)
    assert collect_by_id(stored_df, "start", "n_tokens", "ids_crc32") == expected


def test_token_counts_match_sentencepiece(spark, sample_dir, sample):
    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_file(COUNT_TOKENIZER)))
    counts = map(len, tokenizer.encode(list(sample.text)))
    expected = {
        i: (len(t.encode()), n, n > 4096)
        for i, t, n in zip(sample.doc_id, sample.text, counts)
    }
    counts_df = queries.token_counts(spark, sample_dir)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens", "over_limit") == expected
