"""Test the executor-side kernels against brute force, using generated blocks with many ties."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextshelf.kernels.arrays import top_k_per_group
from nextshelf.kernels.cells import CellIndex
from nextshelf.kernels.merging import merge_top_k
from nextshelf.kernels.placing import count_ranked_ahead, with_target
from nextshelf.kernels.scoring import ItemBlock
from tests.support import top_k_by_brute_force

property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)
vectors = st.dictionaries(
    st.integers(-50, 50),
    st.tuples(*[st.integers(-2, 2).map(float)] * 3),
    min_size=1,
    max_size=25,
)


def make_item_block(items: dict, **extra_columns) -> ItemBlock:
    return ItemBlock(
        pa.table({"item": list(items), "vector": list(items.values()), **extra_columns})
    )


def make_query_table(queries: dict, **extra_columns) -> pa.Table:
    return pa.table(
        {"query": list(queries), "vector": list(queries.values()), **extra_columns}
    )


def as_dict(batches) -> dict:
    return {
        row["query"]: row["items"] for batch in batches for row in batch.to_pylist()
    }


@property_test_settings
@given(vectors, vectors, st.integers(1, 30), st.randoms(use_true_random=False))
def test_top_k_excludes_seen_items(queries, items, k, rng):
    seen = {
        query: rng.sample(list(items), rng.randint(0, len(items))) for query in queries
    }
    seen_column = pa.array(
        [item_ids or None for item_ids in seen.values()], pa.list_(pa.int64())
    )
    seen_pairs = {
        (query, item) for query, item_ids in seen.items() for item in item_ids
    }
    actual = as_dict(
        make_item_block(items).best(make_query_table(queries, seen=seen_column), k)
    )
    assert actual == top_k_by_brute_force(queries, items, k, seen_pairs)


@property_test_settings
@given(vectors, vectors)
def test_count_ranked_ahead_matches_position_in_full_ranking(queries, items):
    ranking = top_k_by_brute_force(queries, items, len(items))
    pairs = [
        {
            "query": query,
            "vector": queries[query],
            "item": item,
            "item_vector": items[item],
        }
        for query, item_ids in ranking.items()
        for item in item_ids
    ]
    positions = count_ranked_ahead(
        make_item_block(items), with_target(pa.Table.from_pylist(pairs))
    )
    assert positions.tolist() == list(range(len(items))) * len(queries)


@property_test_settings
@given(vectors, vectors, st.integers(1, 30))
def test_probing_all_cells_is_exact(queries, items, k):
    assignments = np.arange(len(items), dtype=np.int32) % 4
    cell_ids, sizes = np.unique_counts(assignments)
    pivots = np.eye(4, 3)[: len(sizes)]
    index = CellIndex(
        cell_ids, sizes, pivots, np.ones(len(sizes)), 1.0, 1.0, pivots, pivots
    )
    actual = as_dict(
        make_item_block(items, cell=assignments).best_nearby(
            make_query_table(queries), k, index, 4
        )
    )
    assert actual == top_k_by_brute_force(queries, items, k)


@pytest.mark.parametrize("k", [1, 3, 20])
def test_top_k_on_blocks_large_enough_for_chunked_prefiltering(k):
    rng = np.random.default_rng(k)
    queries, items = (
        dict(enumerate(rng.integers(-3, 4, (n, 3)) * 1.0)) for n in (200, 1_003)
    )
    queries[0] = queries[150] = np.zeros(3)
    ranking = top_k_by_brute_force(queries, items, len(items))
    seen = [ranking[query][: query * 6 : 1 + query % 2] for query in queries]
    unseen = {
        q: [i for i in ranking[q] if i not in seen_ids]
        for q, seen_ids in enumerate(map(set, seen))
    }
    actual = as_dict(
        make_item_block(items).best(make_query_table(queries, seen=seen), k)
    )
    assert actual == {
        query: item_ids[:k] for query, item_ids in unseen.items() if item_ids
    }


@pytest.mark.parametrize("rank", [5, 20, 33])
def test_identical_vectors_tie_regardless_of_position(rank):
    rng = np.random.default_rng(rank)
    items = dict(enumerate(np.tile(rng.normal(size=(3, rank)), (67, 1))))
    queries = dict(enumerate(rng.normal(size=(30, rank))))
    actual = as_dict(make_item_block(items).best(make_query_table(queries), 100))
    assert actual == top_k_by_brute_force(queries, items, 100)


def test_duplicate_vectors_beyond_k_are_skipped_unless_earlier_ones_are_seen():
    items = {
        item: [1.0, 0.0] if item % 3 else [0.0, item / 3e3] for item in range(3_000)
    }
    block = make_item_block(items)
    duplicates = [item for item in items if item % 3]
    assert as_dict(block.best(make_query_table({0: [1.0, 1.0]}), 3)) == {
        0: duplicates[:3]
    }
    actual = as_dict(
        block.best(make_query_table({0: [1.0, 1.0]}, seen=[duplicates[:700]]), 3)
    )
    assert actual == {0: duplicates[700:703]}


def test_ranking_respects_differences_below_float32_precision():
    items = {item: [1 + (item * 7 % 2_000) * 1e-12, 0.5] for item in range(2_000)}
    queries = {0: [1.0, 1.0], 1: [-1e30, 0.0], 2: [1e-30, 0.0]}
    actual = as_dict(make_item_block(items).best(make_query_table(queries), 5))
    assert actual == top_k_by_brute_force(queries, items, 5)


def test_minimum_score_threshold_is_inclusive():
    items = {item: [float(item // 2)] for item in range(10)}
    actual = as_dict(
        make_item_block(items).best(
            make_query_table({0: [1.0], 1: [1.0]}, floor=[3.0, 99.0]), 8
        )
    )
    assert actual == {0: [8, 9, 6, 7]}


@pytest.mark.parametrize("batch_rows", [1, 2, 5])
def test_partial_top_k_results_merge_across_batches(batch_rows):
    partial_results = pa.table(
        {
            "query": [1, 2, 2, 2, 3],
            "items": [["a"], ["d", "e"], ["c"], ["f", "b"], ["a", "b"]],
            "scores": [[0.0], [2.0, 1.0], [2.0], [3.0, -1.0], [1.0, 1.0]],
        }
    )
    merged = pa.Table.from_batches(
        merge_top_k(partial_results.to_batches(batch_rows), 2)
    )
    assert merged["items"].to_pylist() == [["a"], ["f", "c"], ["a", "b"]]


def test_top_k_per_group_orders_scores_too_close_for_fast_sort():
    groups = np.full(4, 2**40)
    scores = np.array([1, 1 + 1e-9, 1, 1 - 1e-9])
    assert top_k_per_group(groups, scores, np.array([9, 8, 7, 6]), 3).tolist() == [
        1,
        2,
        0,
    ]
