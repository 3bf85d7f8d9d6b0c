from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from nextshelf.operators.dictionaries import union_sides
from nextshelf.operators.graph import (
    STEPS_BEFORE_SHORTCUT,
    connected_components,
    dense_core,
)
from tests.support import make_dataframe, settings, collect_sorted

PAIR_SCHEMA = "user_id bigint, book_id bigint"
NULL_ID_PAIRS = [(None, 1), (1, None), (None, None)]


def core_by_brute_force(pairs, min_books_exclusive, min_readers):
    pairs = set(pairs)
    while True:
        user_degree, book_degree = Counter(u for u, _ in pairs), Counter(
            b for _, b in pairs
        )
        remaining = {
            (u, b)
            for u, b in pairs
            if user_degree[u] > min_books_exclusive and book_degree[b] >= min_readers
        }
        if remaining == pairs:
            return sorted((u, b, user_degree[u], book_degree[b]) for u, b in pairs)
        pairs = remaining


def components_by_brute_force(pairs):
    components = []
    for user, book in pairs:
        edge = {("user", user), ("book", book)}
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]
    rows = []
    for component in components:
        users = [raw_id for side, raw_id in component if side == "user"]
        rows += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    return sorted(rows)


def co_read_by_brute_force(pairs, k, min_shared):
    readers = {
        book: {u for u, b in pairs if b == book} for book in {b for _, b in pairs}
    }
    neighbors = {book: [] for book in readers}
    for a, b in permutations(readers, 2):
        if (n_shared := len(readers[a] & readers[b])) >= min_shared:
            neighbors[a].append((-n_shared / len(readers[a] | readers[b]), b, n_shared))
    return sorted(
        (book, rank, neighbor, n_shared, -neg_jaccard)
        for book, entries in neighbors.items()
        for rank, (neg_jaccard, neighbor, n_shared) in enumerate(sorted(entries)[:k], 1)
    )


def test_dense_core_prunes_chain_iteratively(spark, either_plan):
    biclique = [(user, book) for user in range(3) for book in range(3)]
    chain = [(user, user + offset) for user in range(3, 7) for offset in (-1, 0)]
    core = dense_core(
        make_dataframe(spark, biclique * 2 + chain + NULL_ID_PAIRS, PAIR_SCHEMA), 1, 2
    )
    assert collect_sorted(core) == [(user, book, 3, 3) for user, book in biclique]


def test_dense_core_prunes_long_chain_and_keeps_cycle(spark):
    biclique = [(user, book) for user in range(3) for book in range(3)]
    chain = [(user, user + offset) for user in range(3, 400) for offset in (-1, 0)]
    cycle = [
        (1_000 + n, 1_000 + (n + offset) % 20) for n in range(20) for offset in (0, 1)
    ]
    core = dense_core(
        make_dataframe(spark, biclique + chain + cycle, PAIR_SCHEMA), 1, 2
    )
    assert collect_sorted(core) == core_by_brute_force(biclique + chain + cycle, 1, 2)
    assert core.count() == len(biclique + cycle)


def test_dense_core_prunes_chain_above_degree_threshold_in_few_iterations(
    spark, caplog
):
    biclique = [(user, -1 - book) for user in range(-6, 0) for book in range(35)]
    users = np.random.default_rng(0).permutation(400).tolist()
    chain = [
        (user, 8 * i + offset)
        for i, user in enumerate(users)
        for offset in range(-3, 37)
    ]
    with caplog.at_level("INFO", "nextshelf.operators.graph"):
        core = dense_core(make_dataframe(spark, biclique + chain, PAIR_SCHEMA))
    assert collect_sorted(core) == core_by_brute_force(biclique + chain, 30, 5)
    assert len(caplog.records) <= STEPS_BEFORE_SHORTCUT + 2


def test_dense_core_prunes_chain_too_large_for_one_task(spark):
    biclique = [(user, book) for user in range(3) for book in range(3)]
    chain = [(user, user + offset) for user in range(3, 20) for offset in (-1, 0)]
    with settings(spark, {"spark.nextshelf.groupRows": 20}):
        core = dense_core(make_dataframe(spark, biclique + chain, PAIR_SCHEMA), 1, 2)
    assert collect_sorted(core) == [(user, book, 3, 3) for user, book in biclique]


def test_dense_core_can_be_empty(spark):
    assert dense_core(make_dataframe(spark, [(1, 1), (2, 1)], PAIR_SCHEMA)).count() == 0


def test_connected_components_span_long_chains_and_distinguish_user_and_book_ids(spark):
    users = np.random.default_rng(0).permutation(np.arange(1_000, 1_150)).tolist()
    pairs = [(user, i + offset) for i, user in enumerate(users) for offset in (0, 1)]
    pairs += [
        (user, 5_000 + user + offset) for user in range(-40, 110) for offset in (0, 1)
    ]
    pairs += [(9_000, 9_001), (9_001, 9_000), (9_001, 9_000)]
    actual = union_sides(
        *connected_components(make_dataframe(spark, pairs + NULL_ID_PAIRS, PAIR_SCHEMA))
    )
    assert collect_sorted(actual) == components_by_brute_force(pairs)
