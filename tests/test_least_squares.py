import numpy as np
import pytest

from nextshelf.operators.least_squares import (
    RidgeSolver,
    compute_gram_matrix,
    materialize_rating_sums,
)
from tests.support import make_dataframe, ridge_by_brute_force, make_vectors

RANDOM = np.random.default_rng(8)
BOOKS = dict(enumerate(RANDOM.normal(size=(300, 4))))


def test_ridge_solver_matches_brute_force_on_skewed_ratings(spark, either_plan):
    ratings = [(0, book, book % 6) for book in range(310)]
    ratings += [
        (user, user * n % 305, n % 6) for user in range(1, 40) for n in range(user)
    ]
    ratings += [
        (50, 3, 0),
        (50, 4, 0),
        (51, 305, 4),
        (52, 7, 1),
        (52, 7, 5),
        (52, 7, 5),
    ]
    rows_with_nulls = [(None, 1, 5), (1, None, 5), (1, 1, None)]
    df = make_dataframe(
        spark, ratings + rows_with_nulls, "user_id bigint, book_id bigint, rating int"
    )
    solver = RidgeSolver(materialize_rating_sums(df), "user_id")
    actual = solver.solve(make_vectors(spark, "book_id", BOOKS)).table.collect()

    expected = ridge_by_brute_force(ratings, BOOKS)
    assert sorted(row.user_id for row in actual) == sorted(expected)
    for user, n_ratings, features, squared_error in actual:
        residuals = [
            r - expected[u] @ BOOKS.get(b, np.zeros(4))
            for u, b, r in ratings
            if u == user
        ]
        assert features == pytest.approx(expected[user])
        assert (n_ratings, squared_error) == (
            len(residuals),
            pytest.approx(np.square(residuals).sum()),
        )


def test_gram_matrix(spark):
    matrix = np.array(list(BOOKS.values()))
    assert compute_gram_matrix(make_vectors(spark, "book_id", BOOKS)) == pytest.approx(
        matrix.T @ matrix
    )
