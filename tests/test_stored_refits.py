"""Tests for refitting a model that is too large to broadcast."""

import numpy as np
import pyarrow as pa
import pytest

from nextshelf.kernels.ridge import errors_from_shards

NO_BROADCAST_CONF = {
    "spark.nextshelf.broadcastValues": 200,
    "spark.nextshelf.blockPairs": 1_000,
}


def test_skips_ratings_missing_user_or_book_vector():
    ratings = pa.table(
        {"user_id": list("aaab"), "book_id": [1, 1, 2, 1], "rating": [3.0, 5, 1, 1]}
    )
    users = pa.table({"user_id": ["a", "c"], "features": [[1.0, 2], [9, 9]]})
    books = pa.table({"book_id": [1], "features": [[0.0, 1]]})
    (errors,) = errors_from_shards(ratings, [books, users], 2)
    assert errors.to_pylist() == [{"n_scored": 2, "squared_error": 10.0}]
    (errors,) = errors_from_shards(ratings, [], 2)
    assert errors.to_pylist() == [{"n_scored": 0, "squared_error": 0.0}]
