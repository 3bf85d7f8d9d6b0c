"""Tests for batch job outputs and for behavior on reruns and after interruptions."""

import numpy as np
import pytest
from nextshelf.operators.splits import SplitRule
from nextshelf.plans import retrieval, serving
from nextshelf.queries import fitting, searching
from nextshelf.queries.dataset import Dataset
from nextshelf.queries.splitting import WRITE_SPLITS_SQL
from nextshelf.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, load_stored_vectors


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def stop(*args, **kwargs):
    raise InterruptedError


def test_exported_vectors_are_sorted_by_id(spark, data, tmp_path):
    books = serving.export_factors(spark, data.model_path, str(tmp_path))["books"]
    ids = [
        r.book_id
        for f in sorted(books.inputFiles())
        for r in spark.read.parquet(f).collect()
    ]
    assert ids == list(load_stored_vectors(data.model_path, "book"))


def test_model_is_not_promoted_without_evaluation_rows(spark, empty_dir):
    assert fitting.promote_model(spark, empty_dir).first() == (
        0,
        None,
        None,
        None,
        False,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_retrieval_metrics_include_books_missing_from_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, searching.EXACT_RETRIEVAL_METRICS_SQL)
    assert_same_rows(
        searching.retrieve_exact(spark, data_dir).drop("seconds"), expected
    )
    approx = searching.retrieve_approx(spark, data_dir).first().asDict()
    assert approx.pop("build_seconds") > 0 and approx.pop("query_seconds") > 0
    assert approx == pytest.approx(expected.to_pylist()[0], rel=0.25)


def test_more_probes_never_reduce_recall(spark, data):
    comparison_df = retrieval.compare_retrieval(
        spark, data.test_path, data.model_path, 5
    )
    exact, *approx = comparison_df.collect()
    recalls = [row.recall for row in approx]
    assert (exact.method, exact.recall) == ("exact", 1.0)
    assert (
        len(approx) > 1
        and recalls == sorted(recalls)
        and 0 < recalls[0] < recalls[-1] <= 1
    )
    assert {row.n_users for row in approx} == {exact.n_users}


@pytest.mark.parametrize(
    ("method", "k"), [("False", 5), ("exact", 0), ("exact", "5"), ("approx", 2.5)]
)
def test_retrieval_rejects_invalid_arguments(spark, data, method, k):
    with pytest.raises(ValueError):
        retrieval.retrieve(spark, data.test_path, data.model_path, method, k)
