"""Tests for the columns that retrieval jobs materialize to disk."""

import pytest

from nextshelf.plans import retrieval
from nextshelf.queries.dataset import Dataset


@pytest.fixture
def stored_columns(monkeypatch) -> set[str]:
    columns = set()
    original_materialize = retrieval.materialize

    def spy_materialize(df):
        columns.update(df.columns)
        return original_materialize(df)

    monkeypatch.setattr(retrieval, "materialize", spy_materialize)
    return columns


def test_compare_retrieval_materializes_book_ids_without_scores(
    spark, odd_dir, stored_columns
):
    data = Dataset(spark, odd_dir)
    runs = retrieval.compare_retrieval(
        spark, data.test_path, data.model_path, 5, [1.0]
    ).collect()
    assert [run.recall for run in runs] == [1.0, 1.0]
    assert "book_ids" in stored_columns and "scores" not in stored_columns


def test_retrieve_materializes_book_ids_without_scores(spark, odd_dir, stored_columns):
    data = Dataset(spark, odd_dir)
    assert (
        retrieval.retrieve(spark, data.test_path, data.model_path, "approx", 5)
        .first()
        .n_users
    )
    assert "book_ids" in stored_columns and "scores" not in stored_columns
