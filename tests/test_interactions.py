from nextshelf.operators import interactions
from tests.support import make_dataframe, collect_sorted


def test_read_filter_keeps_zero_ratings_and_drops_null_flags(spark):
    df = make_dataframe(
        spark, [(1, 0), (0, 5), (None, 4), (2, 3)], "is_read int, rating int"
    )
    assert collect_sorted(interactions.filter_read(df)) == [(1, 0)]


def test_active_users_require_more_than_thirty_distinct_books(spark):
    rows = [(1, b, 1) for b in range(30)] + [(2, b, 1) for b in range(31)]
    rows += [(3, b % 30, 1) for b in range(31)] + [(3, None, 1), (3, 99, 0)]
    log = make_dataframe(spark, rows, "user_id bigint, book_id bigint, is_read int")
    assert collect_sorted(interactions.active_users(log)) == [(2, 31, 31)]


def test_binarize_treats_null_as_not_relevant(spark):
    df = make_dataframe(spark, enumerate([0, 2, 3, 5, None]), "n int, rating int")
    assert [
        rating for _, rating in collect_sorted(interactions.binarize_ratings(df))
    ] == [0, 0, 1, 1, 0]


def test_subtract_removes_all_matches_and_keeps_unmatched_duplicates(spark):
    left = make_dataframe(spark, [(1,), (1,), (2,), (2,), (None,)], "x int")
    right = make_dataframe(spark, [(1,), (None,)], "x int")
    assert collect_sorted(interactions.subtract_interactions(left, right)) == [
        (2,),
        (2,),
    ]


def test_subtract_handles_row_hash_collisions(spark):
    """Spark's row hash skips nulls, so these two rows have the same hash."""
    left, right = (
        make_dataframe(spark, [row], "x int, y int") for row in ((1, None), (None, 1))
    )
    assert collect_sorted(interactions.subtract_interactions(left, right)) == [
        (1, None)
    ]


def test_project_renames_source_columns(spark):
    df = make_dataframe(
        spark, [("u", "i", 4.5, 0)], "who string, what string, stars double, other int"
    )
    projected = interactions.project_ratings(df, "who", "what", "stars")
    assert projected.first().asDict() == {"user_id": "u", "book_id": "i", "rating": 4.5}


def test_union_matches_columns_by_name(spark):
    left = make_dataframe(spark, [(1, 2)], "a int, b int")
    right = make_dataframe(spark, [(2, 1)], "b int, a int")
    assert collect_sorted(interactions.union_interactions(left, right)) == [
        (1, 2),
        (1, 2),
    ]
