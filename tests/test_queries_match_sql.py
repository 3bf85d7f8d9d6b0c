"""Check that every query with a reference SQL statement matches DuckDB's result for it."""

import inspect

import pytest

from nextshelf.queries.listing import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Fully exercising these queries takes more than 500 books, or enough users for a 1% sample.
NEED_MORE_DATA = (
    "prepare_splits",
    "sample_users",
    "user_funnel",
    "evaluate_model",
    "metrics_by_cutoff",
    "popularity_baseline",
)

# These queries must return rows even when their input tables are empty.
NONEMPTY_ON_EMPTY_INPUT = (
    "publish_tables",
    "user_funnel",
    "evaluate_model",
    "metrics_by_cutoff",
    "popularity_baseline",
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_same_rows(QUERIES[name](spark, odd_dir), run_sql(odd_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", NEED_MORE_DATA)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    expected = run_sql(sample_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", NONEMPTY_ON_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir), run_sql(empty_dir, STATEMENTS[name])
    )
