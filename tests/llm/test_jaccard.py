from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from nextshelf.llm import jaccard
from nextshelf.llm.jaccard import JaccardJoin
from nextshelf.llm.kernels.shingle_sets import (
    JaccardSimilarity,
    bitmap_of,
    intersection_size,
    find_candidate_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, settings, collect_sorted

FOUR_WORD_SIMILARITY = JaccardSimilarity(shingle_words=4, threshold=0.85)


def make_shingles(text, width=4):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, len(words) > 0))
    }


def similar_pairs_by_brute_force(texts):
    sets = {doc_id: make_shingles(text) for doc_id, text in texts.items()}
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: score
        for pair, score in similarities.items()
        if score >= Fraction(85, 100)
    }


def find_connected_components(ids, edges):
    component_by_id = {doc_id: doc_id for doc_id in ids}
    for edge in edges:
        low, high = sorted(component_by_id[node] for node in edge)
        component_by_id = {
            doc_id: low if c == high else c for doc_id, c in component_by_id.items()
        }
    return component_by_id


@pytest.fixture(scope="module")
def texts():
    frequent_text, chain_text, boilerplate, long_text = map(
        prose, (1, 2, 3, 4), (90, 400, 80, 30_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *("", "ONE", "two words", "Two\twords", "É", "é"),
        *(replace_words(frequent_text, i % 90, (7 * i) % 89) for i in range(60)),
        *[frequent_text] * 20,
        *(
            " ".join(chain_text.split()[start : start + 100])
            for start in range(0, 300, 7)
        ),
        *(f"{boilerplate} {prose(100 + n, n)}" for n in range(1, 40)),
        *(prose(5, n_shingles + 3) for n_shingles in (17, 20, 24, 84, 100)),
        *(
            long_text,
            replace_words(long_text, *range(0, 30_000, 60)),
            replace_words(long_text, *range(0, 30_000, 21)),
        ),
        *(prose(seed, 50) for seed in range(200, 230)),
    ]
    return {(37 * i) % 1009 - 500: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_CONF | {"spark.nextshelf.tileSets": 7}]
)
def test_components_and_links_match_brute_force(spark, texts, limits):
    links = similar_pairs_by_brute_force(texts)
    component_by_id = find_connected_components(texts, links)
    with settings(spark, limits):
        join = JaccardJoin(documents(spark, texts.items()), FOUR_WORD_SIMILARITY)
        components_df = join.components()
        classes = collect_by_id(join.classes(), "class_id")
        assert collect_sorted(components_df) == sorted(
            (i, len(make_shingles(t)), component_by_id[i]) for i, t in texts.items()
        )
        expected_class_links = {
            (*sorted((classes[a], classes[b])), float(score))
            for (a, b), score in links.items()
            if score < 1
        }
        assert collect_sorted(join.links()) == sorted(expected_class_links)
    assert classes == find_connected_components(
        texts, [pair for pair, score in links.items() if score == 1]
    )
    assert Fraction(85, 100) in links.values()


def test_comparisons_scale_linearly_for_near_duplicates_and_near_misses(
    spark, monkeypatch
):
    comparison_counts = []
    bound_by_bitmaps = jaccard._bound_by_bitmaps

    def count_comparisons(probes, members, *args):
        comparison_counts.append(probes.select("tile").join(members, "tile").count())
        return bound_by_bitmaps(probes, members, *args)

    monkeypatch.setattr(jaccard, "_bound_by_bitmaps", count_comparisons)
    original, template = prose(1, 100), prose(2, 100)
    near_duplicates = [
        original,
        *(f"{original} {prose(seed, 5)}" for seed in range(1_000, 1_999)),
    ]
    shared_prefix = template.rsplit(" ", 10)[0]
    near_misses = [
        template,
        *(f"{shared_prefix} {prose(seed, 12)}" for seed in range(2_000, 2_999)),
    ]
    join = JaccardJoin(
        documents(spark, enumerate(near_duplicates + near_misses)), FOUR_WORD_SIMILARITY
    )
    assert collect_by_id(join.components(), "component_id") == {
        i: i * (i >= 1_000) for i in range(2_000)
    }
    assert sum(comparison_counts) <= 5 * 2_000


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    a, b, c = (prose(seed, 200) for seed in range(3))
    rows = [
        (None, a),
        (5, replace_words(a, 9)),
        (5, replace_words(a, 9)),
        (5, b),
        (None, c),
        (7, None),
        (7, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "_key", "size", "digest", "component"
    )
    join = JaccardJoin(docs)
    assert Counter(collect_sorted(join.components())) == {
        (None, 196, 5): 1,
        (5, 196, 5): 3,
        (None, 196, None): 1,
        (7, 0, 7): 2,
    }
    deduplicated_df = join.one_per_component()
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        set(rows[1:])
    )


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().count() == join.one_per_component().count() == 0


@examples(deadline=None)
@given(st.lists(st.text("aAbé \n\x00", max_size=60), min_size=1), st.integers(1, 6))
def test_shingle_hashing_preserves_set_and_union_sizes(texts, width):
    shingles, sizes = JaccardSimilarity(width).sets_of(
        pa.array(["skipped", *texts])[1:]
    )
    assert sizes.tolist() == [len(make_shingles(text, width)) for text in texts]
    assert len(set(shingles.tolist())) == len(
        set().union(*(make_shingles(t, width) for t in texts))
    )


def test_bitmap_filter_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    universe = np.sort(np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 2_000))
    sets = [
        universe[start : start + 240 + start // 2] for start in (*range(0, 60, 3), 900)
    ]
    sizes = np.array(list(map(len, sets)))
    positions = np.arange(len(sets))
    bitmaps = np.array(list(map(bitmap_of, sets)), object)
    candidates = set(
        find_candidate_pairs(
            FOUR_WORD_SIMILARITY, bitmaps, sizes, positions, positions == 9
        )[:, 1]
    )
    overlaps = np.array([intersection_size(sets[9], other) for other in sets])
    matches = set(
        positions[FOUR_WORD_SIMILARITY.is_reached(overlaps, sizes + sizes[9])]
    ) - {9}
    assert matches and matches <= candidates and len(candidates) <= len(matches) + 3


def test_similar_sets_fall_in_same_or_adjacent_size_bands():
    sizes = np.arange(1, 5_000)
    assert set(
        FOUR_WORD_SIMILARITY.bands(sizes * 100 // 85)
        - FOUR_WORD_SIMILARITY.bands(sizes)
    ) == {0, 1}
