import numpy as np
import pytest

from nextshelf.operators.recommend import recommend_approx
from nextshelf.queries.searching import index_new_books
from tests.support import (
    ridge_by_brute_force,
    run_sql,
    load_stored_vectors,
)


def expected_vectors(data_dir):
    """Return the stored user vectors, stored book vectors and ridge-fitted new book vectors."""
    users = load_stored_vectors(data_dir, "user")
    books = load_stored_vectors(data_dir, "book")
    events = run_sql(
        data_dir,
        """SELECT DISTINCT event_id, book_id, user_id, rating FROM interaction_feed
           WHERE is_read = 1 AND rating IS NOT NULL AND book_id IS NOT NULL""",
    )
    rows = zip(*events.drop_columns("event_id").to_pydict().values())
    new_book_ratings = [row for row in rows if row[0] not in books and row[1] in users]
    return users, books, ridge_by_brute_force(new_book_ratings, users)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_index_new_books_returns_exact_scores_and_meets_recall_targets(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    users, stored_books, new_books = expected_vectors(data_dir)
    books = dict(sorted((stored_books | new_books).items()))
    rows = index_new_books(spark, data_dir).sort("user_id", "rank").collect()
    assert [row[:2] for row in rows] == [
        (user, rank) for user in users for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row.user_id, -row.score, row.book_id))
    for user, _, book, score, is_new in rows:
        assert abs(score - users[user] @ books[book]) < 1e-9 and is_new == (
            book in new_books
        )

    book_ids = np.array(list(books))
    book_matrix = np.array(list(books.values()))
    top_indices = {
        user: np.argsort(-book_matrix @ users[user], kind="stable")[:10]
        for user in users
    }
    exact_pairs = {
        (user, book)
        for user, indices in top_indices.items()
        for book in book_ids[indices].tolist()
    }
    exact_new_pairs = {pair for pair in exact_pairs if pair[1] in new_books}
    actual_pairs = {(row.user_id, row.book_id) for row in rows}
    assert len(actual_pairs & exact_pairs) >= 0.9 * len(exact_pairs)
    assert len(actual_pairs & exact_new_pairs) >= 0.7 * len(exact_new_pairs) > 0


def test_empty_input_returns_no_recommendations(spark, empty_dir):
    assert index_new_books(spark, empty_dir).count() == 0
