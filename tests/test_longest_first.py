"""Test that exact search scans items by descending norm and prunes those that cannot reach the top k.

All vectors are synthetic.
"""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nextshelf.kernels.arrays import iter_slices, to_matrix
from nextshelf.kernels.scoring import ItemBlock
from nextshelf.kernels.sweeping import best_in_shards
from nextshelf.operators.search.tiles import Shards
from nextshelf.sources.scratch import ScratchTable
from tests.support import top_k_by_brute_force, settings, make_vectors
from tests.test_kernels import (
    as_dict,
    make_query_table,
    property_test_settings,
    vectors,
)


def slice_by_descending_norm(items: dict, shard_size: int):
    ids = sorted(items, key=lambda item: -np.linalg.norm(items[item]))
    return iter_slices(
        pa.table({"item": ids, "vector": [items[item] for item in ids]}), shard_size
    )


def norms_by_shard(spark, matrix: np.ndarray, shard_size: int) -> list[list[float]]:
    def compute_norms(_, shards):
        for shard in shards:
            norms = np.linalg.norm(to_matrix(shard["vector"]), axis=1)
            yield pa.record_batch({"lengths": [norms]})

    items = make_vectors(spark, "book_id", dict(enumerate(matrix))).named(
        "vector", "item"
    )
    with settings(spark, {"spark.nextshelf.tileVectors": shard_size}):
        shards = Shards(items, len(matrix))
        queries = ScratchTable(spark.range(1))
        rows = shards.sweep(
            queries, compute_norms, "lengths array<double>", 1
        ).collect()
    return [row.lengths for row in rows]


def test_shards_are_scanned_in_descending_norm_tiers(spark):
    shards = norms_by_shard(spark, np.random.default_rng(1).normal(size=(700, 4)), 100)
    tiers = [np.concatenate(tier) for tier in (shards[:1], shards[1:3], shards[3:])]
    assert sum(map(len, tiers)) == 700
    assert tiers[0].min() >= tiers[1].max() and tiers[1].min() >= tiers[2].max()


@pytest.mark.parametrize("value", [0.0, 1.0])
def test_shards_stay_balanced_when_norms_are_equal(spark, value):
    sizes = [
        len(shard) for shard in norms_by_shard(spark, np.full((700, 4), value), 100)
    ]
    assert sum(sizes) == 700 and max(sizes) < 140


def test_shards_that_cannot_reach_top_k_are_pruned(monkeypatch):
    query_counts, original_best = [], ItemBlock.best

    def spy_best(block, queries, k):
        query_counts.append(len(queries))
        return original_best(block, queries, k)

    monkeypatch.setattr(ItemBlock, "best", spy_best)
    items = {n: (float(n), 1.0) for n in range(40)}
    queries = {1: (1.0, 0.0), 2: (2.0, 0.5), 3: (0.0, 0.0), 4: (-1.0, 0.0)}
    actual = as_dict(
        best_in_shards(
            make_query_table(queries), slice_by_descending_norm(items, 10), 3
        )
    )
    assert actual == top_k_by_brute_force(queries, items, 3)
    assert query_counts == [4, 2, 2, 2]


@property_test_settings
@given(
    vectors,
    vectors,
    st.integers(1, 6),
    st.integers(1, 5),
    st.randoms(use_true_random=False),
)
def test_pruning_preserves_ties_and_exclusions(queries, items, k, shard_size, rng):
    seen = {
        query: rng.sample(list(items), rng.randint(0, len(items))) for query in queries
    }
    seen_column = pa.array(seen.values(), pa.list_(pa.int64()))
    seen_pairs = {
        (query, item) for query, item_ids in seen.items() for item in item_ids
    }
    actual = as_dict(
        best_in_shards(
            make_query_table(queries, seen=seen_column),
            slice_by_descending_norm(items, shard_size),
            k,
        )
    )
    assert actual == top_k_by_brute_force(queries, items, k, seen_pairs)
