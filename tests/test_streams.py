"""Tests for streaming jobs that deliver the feed in parts and simulate a mid-batch failure."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nextshelf.queries import streams
from nextshelf.queries.dataset import Dataset
from nextshelf.queries.shared_sql import DEDUPLICATED_EVENTS, READ
from nextshelf.sources.buckets import Bucketing
from nextshelf.sources.keyed_table import KeyedTable
from nextshelf.sources.models import load_model
from nextshelf.sources.versions import VersionedOutput
from nextshelf.streaming.feed import ROCKSDB_STATE_CONF, read_feed
from nextshelf.streaming.landing import IngestFeed, RouteSplits
from nextshelf.streaming.learning import RefreshModel, RefreshRecommendations
from nextshelf.streaming.monitors import (
    BookRatings,
    DailyError,
    NewlyActiveUsers,
    TrendingBooks,
)
from tests.support import (
    assert_same_rows,
    top_k_by_brute_force,
    collect_vectors_by_id,
    ridge_by_brute_force,
    run_sql,
    settings,
    load_stored_vectors,
    collect_sorted,
)

JOB_INPUTS = {
    IngestFeed: [],
    RouteSplits: ["log"],
    NewlyActiveUsers: ["log"],
    BookRatings: [],
    DailyError: ["model"],
    TrendingBooks: [],
    RefreshRecommendations: ["log", "books"],
    RefreshModel: ["log", "model"],
}


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def deliver_feed_part(data: Dataset, input_dir: Path, part: int, parts: int):
    """Write one part of the feed to ``input_dir`` and return a stream over that directory."""
    feed = pq.read_table(data.feed_path)
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        feed.take(np.arange(part, len(feed), parts)), input_dir / f"{part}.parquet"
    )
    return read_feed(data.spark, str(input_dir), files_per_batch=1)


def run_with_batch_replay(
    job_cls, data: Dataset, work_dir: Path, *inputs, parts: int = 2
):
    """Run a job, deleting the first batch's commit log so that Spark replays it on restart."""
    job = job_cls(data.spark, str(work_dir / "job"), *inputs)
    job.catch_up(deliver_feed_part(data, work_dir / "inbox", 0, parts))
    for commit_file in (work_dir / "job/checkpoint/commits").iterdir():
        commit_file.unlink()
    job = job_cls(data.spark, str(work_dir / "job"), *inputs)
    for part in range(1, parts):
        job.catch_up(deliver_feed_part(data, work_dir / "inbox", part, parts))
    return job.result()


def load_rating_tuples(data_dir: str, table: str) -> list[tuple]:
    statement = f"""WITH {DEDUPLICATED_EVENTS}
        SELECT user_id, book_id, rating FROM {table} WHERE {READ} AND rating IS NOT NULL"""
    return list(zip(*run_sql(data_dir, statement).to_pydict().values()))


@pytest.mark.parametrize(
    ("kind", "needs", "statement"),
    [
        pytest.param(IngestFeed, [], streams.STREAM_INGEST_FEED_SQL, id="ingest"),
        pytest.param(
            RouteSplits, ["log"], streams.STREAM_ROUTE_SPLITS_SQL, id="splits"
        ),
        pytest.param(
            NewlyActiveUsers, ["log"], streams.STREAM_ACTIVE_USERS_SQL, id="active"
        ),
        pytest.param(BookRatings, [], streams.STREAM_BOOK_RATINGS_SQL, id="ratings"),
        pytest.param(DailyError, ["model"], streams.STREAM_DAILY_ERROR_SQL, id="error"),
        pytest.param(
            TrendingBooks, [], streams.STREAM_TRENDING_BOOKS_SQL, id="trending"
        ),
    ],
)
def test_events_are_applied_exactly_once_after_replay(
    data, tmp_path, kind, needs, statement
):
    result = run_with_batch_replay(
        kind, data, tmp_path, *(getattr(data, name) for name in needs)
    )
    assert_same_rows(result, run_sql(data.model_path, statement))


@pytest.mark.parametrize("column", ["n_readers", "is_read"])
def test_recovers_from_failure_between_table_upserts(
    spark, data, tmp_path, monkeypatch, column
):
    original_upsert = KeyedTable.upsert

    def upsert_or_interrupt(table, df, **metadata):
        if column in df.columns:
            raise InterruptedError
        return original_upsert(table, df, **metadata)

    job = BookRatings(spark, str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_or_interrupt)
        job.catch_up(deliver_feed_part(data, tmp_path / "inbox", 0, 2))
    result = job.catch_up(deliver_feed_part(data, tmp_path / "inbox", 1, 2))
    assert_same_rows(result, run_sql(data.model_path, streams.STREAM_BOOK_RATINGS_SQL))


@pytest.mark.parametrize("kind", JOB_INPUTS)
def test_empty_feed_produces_no_changes(spark, data, tmp_path, kind):
    (tmp_path / "inbox").mkdir()
    job = kind(
        spark,
        str(tmp_path / "job"),
        *(getattr(data, name) for name in JOB_INPUTS[kind]),
    )
    result = job.catch_up(read_feed(spark, str(tmp_path / "inbox")))
    assert (
        result.filter("change != 'kept'") if kind is RefreshModel else result
    ).collect() == []


def deliver_event(data: Dataset, input_dir: Path, **overrides):
    """Stream a new event based on a low-activity known user's first rating of a known book."""
    statement = f"""
        FROM interaction_feed
        SEMI JOIN user_index USING (user_id) SEMI JOIN book_index USING (book_id)
        WHERE {READ} AND rating > 0
        ORDER BY count(*) OVER (PARTITION BY user_id), event_id LIMIT 1"""
    (event,) = run_sql(data.model_path, statement).to_pylist()
    event |= {"event_id": 10**12, "updated_at": event["logged_at"], **overrides}
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([event], pq.read_schema(data.feed_path)),
        input_dir / "one.parquet",
    )
    return read_feed(data.spark, str(input_dir))


@pytest.mark.parametrize(
    "kind", [BookRatings, NewlyActiveUsers, RefreshRecommendations, RefreshModel]
)
def test_single_event_prunes_buckets_and_upserts_at_most_one_row(
    spark, data, tmp_path, monkeypatch, kind
):
    original_read = Bucketing.read
    original_upsert = KeyedTable.upsert
    bucket_reads = []
    upsert_counts = []

    def spy_read(bucketing, spark, path, schema, touched=None):
        df = original_read(bucketing, spark, path, schema, touched)
        if bucketing.n_buckets > 1:
            n_keys = touched.select(*bucketing.keys).distinct().count()
            bucket_reads.append(
                (len({Path(file).parent for file in df.inputFiles()}), n_keys)
            )
        return df

    def spy_upsert(table, df, **metadata):
        upsert_counts.append(original_upsert(table, df, **metadata).count())

    with settings(spark, {"spark.nextshelf.bucketRows": 40}):
        job = kind(
            spark,
            str(tmp_path / "job"),
            *(getattr(data, name) for name in JOB_INPUTS[kind]),
        )
        job.start(deliver_feed_part(data, tmp_path / "inbox", 0, 1)).awaitTermination()
        monkeypatch.setattr(Bucketing, "read", spy_read)
        monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
        job.start(deliver_event(data, tmp_path / "inbox")).awaitTermination()
    assert bucket_reads and all(
        n_buckets <= n_keys for n_buckets, n_keys in bucket_reads
    )
    assert upsert_counts and max(upsert_counts) <= 1


def test_future_dated_event_does_not_close_other_windows(spark, data, tmp_path):
    job = TrendingBooks(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    future_time = datetime(2040, 1, 1, tzinfo=UTC)
    job.catch_up(
        deliver_event(data, input_dir, updated_at=future_time), forget_after="60 days"
    )
    trending_df = job.catch_up(
        deliver_feed_part(data, input_dir, 0, 1), forget_after="60 days"
    )
    expected = run_sql(data.model_path, streams.STREAM_TRENDING_BOOKS_SQL)
    assert_same_rows(trending_df.filter("year(window_start) < 2039"), expected)
    assert trending_df.count() == len(expected) + 7


@pytest.mark.parametrize("kind", [IngestFeed, TrendingBooks])
def test_state_store_uses_rocksdb_and_evicts_expired_rows(spark, data, tmp_path, kind):
    query = kind(spark, str(tmp_path)).start(data.feed_stream, forget_after="1 day")
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    assert operators and all(operator.numRowsRemoved > 0 for operator in operators)
    assert any(metric.startswith("rocksdb") for metric in operators[0].customMetrics)
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONF)


def test_refreshed_recommendations_match_brute_force(data, tmp_path):
    result = run_with_batch_replay(
        RefreshRecommendations, data, tmp_path, data.log, data.books
    )
    books = load_stored_vectors(data.model_path, "book")
    events = [
        row
        for row in load_rating_tuples(data.model_path, "events_once")
        if row[1] in books
    ]
    affected_users = {user for user, _, _ in events}
    logged_ratings = load_rating_tuples(data.model_path, "interactions")
    history = [
        row for row in logged_ratings if row[0] in affected_users and row[1] in books
    ]
    users = ridge_by_brute_force(history + events, books)
    recs = top_k_by_brute_force(users, books, 10, {row[:2] for row in history + events})
    assert len(recs) < len(affected_users), "some reader should have rated every book"
    expected = sorted(
        (u, rank, b)
        for u, book_ids in recs.items()
        for rank, b in enumerate(book_ids, 1)
    )
    rows = collect_sorted(result)
    assert [row[:3] for row in rows] == expected
    assert [row[3] for row in rows] == pytest.approx(
        [users[u] @ books[b] for u, _, b in expected]
    )


def test_model_is_updated_exactly_once_per_batch(spark, data, tmp_path):
    result = run_with_batch_replay(
        RefreshModel, data, tmp_path, data.log, data.model, parts=3
    ).collect()
    assert VersionedOutput(spark, f"{tmp_path}/job/model").current().number == 3

    initial = {
        side: load_stored_vectors(data.model_path, side) for side in ("user", "book")
    }
    expected, ratings, seen = (
        dict(initial),
        load_rating_tuples(data.model_path, "interactions"),
        set(),
    )
    for part in range(3):
        statement = f"""SELECT DISTINCT event_id, user_id, book_id, rating FROM "{part}"
            WHERE {READ} AND rating IS NOT NULL"""
        events = (
            set(zip(*run_sql(tmp_path / "inbox", statement).to_pydict().values()))
            - seen
        )
        seen |= events
        ratings += [event[1:] for event in events]
        _, batch_users, batch_books, _ = map(set, zip(*events))
        user_ratings = [
            (u, b, r)
            for u, b, r in ratings
            if u in batch_users and b in expected["book"]
        ]
        expected["user"] = expected["user"] | ridge_by_brute_force(
            user_ratings, expected["book"]
        )
        book_ratings = [
            (b, u, r)
            for u, b, r in ratings
            if b in batch_books and u in expected["user"]
        ]
        expected["book"] = expected["book"] | ridge_by_brute_force(
            book_ratings, expected["user"]
        )

    published = collect_vectors_by_id(load_model(spark, f"{tmp_path}/job/model").books)
    assert {book_id: list(vector) for book_id, vector in published.items()} == {
        row.id: row.features for row in result if row.side == "book"
    }
    assert sorted(row[:2] for row in result) == sorted(
        (s, i) for s in expected for i in expected[s]
    )
    assert len({(row.side, row.idx) for row in result}) == len(result)
    assert {row.change for row in result} == {"added", "updated", "kept"}
    for row in result:
        assert row.features == pytest.approx(expected[row.side][row.id], abs=1e-5)
        assert (row.change == "added") == (row.id not in initial[row.side])
