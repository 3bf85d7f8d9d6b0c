"""Tests for how large-scale search excludes seen pairs, using synthetic vectors and pairs."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from nextshelf.operators import recommend
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_dataframe,
    make_model,
    settings,
)

SEARCHES = {
    "unseen": lambda model, seen_df: recommend.recommend_all(model, 5, seen=seen_df),
    "audiences": recommend.book_audiences,
}


@pytest.mark.parametrize("name", SEARCHES)
def test_single_section_search_does_not_materialize_seen_pairs(
    spark, monkeypatch, name
):
    rng = np.random.default_rng(4)
    written_columns = []
    original_parquet = DataFrameWriter.parquet
    model = make_model(
        spark, *(dict(enumerate(factors)) for factors in rng.normal(size=(2, 40, 6)))
    )
    pairs = [
        *map(tuple, rng.integers(50, size=(900, 2)).tolist()),
        (None, 1),
        (1, None),
    ]
    seen_df = make_dataframe(spark, pairs, "user_id long, book_id long")
    broadcast_result = SEARCHES[name](model, seen_df).toArrow()

    def spy_parquet(writer, path, **options):
        written_columns.append(writer._df.columns)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(SEARCHES[name](model, seen_df), broadcast_result)
    assert written_columns and ["query", "item"] not in written_columns
