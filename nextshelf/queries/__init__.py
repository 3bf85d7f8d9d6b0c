"""Predefined queries over a directory of tables; see ``dataset.Dataset`` for its contents.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where the result can be
expressed in plain SQL, a constant next to the query holds the DuckDB equivalent, and the tests
check that the two match.
"""
