import math

import numpy as np
import pytest

from nextshelf.operators.evaluation import heldout_book_ranks
from nextshelf.operators.recommend import explode_recommendations
from nextshelf.operators.search import tiles, top_k
from nextshelf.operators.search.top_k import ExactSearch, exact_top_k
from nextshelf.operators.vectors import augment_items, augment_queries
from nextshelf.queries import ids, quality, searching
from nextshelf.sources.scratch import short_lived
from tests.support import (
    LARGE_SCALE_CONF,
    top_k_by_brute_force,
    make_dataframe,
    make_model,
    run_sql,
    settings,
    load_stored_vectors,
    make_vectors,
)


def make_random_vectors(n: int, seed: int, rank: int = 8) -> dict:
    """Return random vectors by ID: one is zero, one has a large norm and a third are duplicates."""
    vectors = np.random.default_rng(seed).normal(size=(n, rank))
    vectors[1] = 0
    vectors[2] *= 5
    vectors[::3] = vectors[0]
    return dict(zip(range(-5, 7 * n - 5, 7), vectors))


USERS = make_random_vectors(20, seed=1)
BOOKS = make_random_vectors(150, seed=2)


def as_dict(top_k_df) -> dict:
    return {query: items for query, items, _ in top_k_df.collect()}


def test_exact_search_with_string_ids_and_exclusions(spark, either_plan):
    users = {f"u{raw_id}": vector for raw_id, vector in USERS.items()} | {
        "zero too": np.zeros(8)
    }
    books = {f"b{raw_id}": vector for raw_id, vector in BOOKS.items()}
    seen = [("u-5", book) for book in books]
    seen += [(user, book) for user in ("u2", "u9") for book in sorted(books)[:-3]] * 2
    seen += [
        ("zero too", "b-5"),
        ("u16", "unknown"),
        ("u16", None),
        (None, "b2"),
        ("who", "b2"),
    ]
    top_k_df = exact_top_k(
        make_vectors(spark, "user_id", users),
        make_vectors(spark, "book_id", books),
        7,
        make_dataframe(spark, seen, "user_id string, book_id string"),
    )
    assert as_dict(top_k_df) == top_k_by_brute_force(users, books, 7, set(seen))


def test_exact_search_returns_all_books_when_k_exceeds_catalogue_size(
    spark, either_plan
):
    users_df = make_vectors(spark, "user_id", USERS)
    books_df = make_vectors(spark, "book_id", BOOKS)
    assert as_dict(exact_top_k(users_df, books_df, 500)) == top_k_by_brute_force(
        USERS, BOOKS, 500
    )


def test_exact_search_handles_hash_tiles_with_one_empty_side(spark):
    books = dict(list(BOOKS.items())[:30])
    with settings(spark, LARGE_SCALE_CONF | {"spark.nextshelf.tileVectors": 1}):
        vector_dfs = make_vectors(spark, "user_id", USERS), make_vectors(
            spark, "book_id", books
        )
        assert as_dict(exact_top_k(*vector_dfs, 4)) == top_k_by_brute_force(
            USERS, books, 4
        )


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of query rows shuffled by each tiled join."""
    counts, original_lanes = [], tiles._lanes

    def spy_lanes(queries_df, n_lanes):
        counts.append(queries_df.count())
        return original_lanes(queries_df, n_lanes)

    monkeypatch.setattr(tiles, "_lanes", spy_lanes)
    return counts


@pytest.mark.parametrize("spare", [top_k.SPARE_DEVIATIONS, 0.5])
def test_each_user_is_shuffled_once_per_full_tile(spark, shipped, monkeypatch, spare):
    """If the per-tile candidate margin is too small, only the affected users are reshuffled."""
    monkeypatch.setattr(top_k, "SPARE_DEVIATIONS", spare)
    books = make_random_vectors(1_000, seed=3)
    with settings(spark, LARGE_SCALE_CONF | {"spark.nextshelf.tileVectors": 100}):
        vector_dfs = make_vectors(spark, "user_id", USERS), make_vectors(
            spark, "book_id", books
        )
        assert as_dict(exact_top_k(*vector_dfs, 40)) == top_k_by_brute_force(
            USERS, books, 40
        )
    assert shipped[0] == len(USERS)
    assert [n < shipped[0] for n in shipped[1:]] == [True] * (spare < 1)


def test_heldout_book_ranks_shuffles_one_row_per_user(spark, shipped):
    ranking = top_k_by_brute_force(USERS, BOOKS, len(BOOKS))
    expected = {
        (user, ranking[user][i], i + 1) for user in USERS for i in range(0, 150, 15)
    }
    holdout_df = make_dataframe(
        spark,
        [(*row[:2], 5) for row in expected],
        "user_id long, book_id long, rating int",
    )
    with settings(spark, LARGE_SCALE_CONF | {"spark.nextshelf.tileVectors": 50}):
        ranks_df = heldout_book_ranks(make_model(spark, USERS, BOOKS), holdout_df)
        assert set(ranks_df.select("user_id", "book_id", "rank").collect()) == expected
    assert shipped == [len(USERS)]


def test_catalogue_broadcast_is_released_on_scope_exit(spark):
    with short_lived(spark):
        search = ExactSearch(make_vectors(spark, "book_id", BOOKS))
        assert search.catalogue._jbroadcast.isValid()
    assert not search.catalogue._jbroadcast.isValid()


def test_augmented_cosine_preserves_inner_product_ranking(spark):
    items_df = augment_items(
        make_vectors(spark, "book_id", {1: [3, 4], 2: [1, 0], 3: [0, 0]})
    )
    augmented = np.array([row.augmented for row in items_df.sort("book_id").collect()])
    assert augmented == pytest.approx(
        np.array([[3, 4, 0], [1, 0, math.sqrt(24)], [0, 0, 5]])
    )
    query = (
        augment_queries(make_vectors(spark, "user_id", {1: [1, 0]})).first().augmented
    )
    assert augmented @ query / 5 == pytest.approx([0.6, 0.2, 0])


def test_ann_index_assigns_books_to_nearest_centroid_in_compact_cells(
    spark, sample_dir
):
    rows = searching.ann_index(spark, sample_dir).sort("book_id").collect()
    books = load_stored_vectors(sample_dir, "book")
    assert [row.book_id for row in rows] == list(books)
    vectors = np.array(list(books.values()))
    sq_norms = (vectors**2).sum(axis=1)
    unit_vectors = np.c_[vectors, np.sqrt(sq_norms.max() - sq_norms)] / np.sqrt(
        sq_norms.max()
    )
    centroids = np.array(list({row.cell: row.centre for row in rows}.values()))
    assert len(centroids) <= math.ceil(math.sqrt(len(books)))
    cosines = np.array([row.cosine for row in rows])
    assert cosines == pytest.approx((unit_vectors @ centroids.T).max(axis=1))
    assert cosines == pytest.approx(
        (unit_vectors * [row.centre for row in rows]).sum(axis=1)
    )
    assert (1 - cosines).mean() <= 0.6 * (1 - np.linalg.norm(unit_vectors.mean(axis=0)))


def check_and_measure_recall(
    rows, queries: dict, items: dict, k: int, itself: bool = True
) -> float:
    """Validate the structure and scores of ``(query, rank, item, score)`` rows; return recall@k."""
    item_matrix = np.array(list(items.values()))
    results_by_query = {}
    for query, rank, item, score in sorted(rows):
        results_by_query.setdefault(query, []).append((rank, item, score))
    assert set(results_by_query) == set(queries)
    n_hits = 0
    for query, entries in results_by_query.items():
        ranks, item_ids, scores = zip(*entries)
        exact_scores = {
            i: s
            for i, s in zip(items, item_matrix @ queries[query])
            if itself or i != query
        }
        assert list(ranks) == list(range(1, k + 1)) and len(set(item_ids)) == k
        assert np.allclose(scores, [exact_scores[item] for item in item_ids])
        assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        n_hits += (np.array(scores) >= sorted(exact_scores.values())[-k] - 1e-9).sum()
    return n_hits / (k * len(queries))


def to_unit_vectors(vectors: dict) -> dict:
    return {
        raw_id: vector / (np.linalg.norm(vector) or 1)
        for raw_id, vector in vectors.items()
    }


def test_recommend_approx_recall_is_at_least_90_percent(spark, sample_dir):
    test_user_ids = set(
        run_sql(sample_dir, "SELECT user_id FROM test_ratings")["user_id"].to_pylist()
    )
    users = {
        u: v
        for u, v in load_stored_vectors(sample_dir, "user").items()
        if u in test_user_ids
    }
    rows = searching.recommend_approx(spark, sample_dir).collect()
    assert (
        check_and_measure_recall(
            rows, users, load_stored_vectors(sample_dir, "book"), 500
        )
        >= 0.9
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_ann_query_recall_is_at_least_90_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    books = load_stored_vectors(data_dir, "book")
    max_norm = max(map(np.linalg.norm, books.values()))
    neighbours = searching.ann_query(spark, data_dir).collect()
    rows = [(*row[:3], (1 - row.distance) * max_norm) for row in neighbours]
    assert (
        check_and_measure_recall(
            rows, to_unit_vectors(load_stored_vectors(data_dir, "user")), books, 5
        )
        >= 0.9
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_similar_users_approx_recall_is_at_least_90_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users = to_unit_vectors(
        {u: v for u, v in load_stored_vectors(data_dir, "user").items() if v.any()}
    )
    rows = searching.similar_users_approx(spark, data_dir).collect()
    assert check_and_measure_recall(rows, users, users, 10, itself=False) >= 0.9
