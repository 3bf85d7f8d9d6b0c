import random
import re
from itertools import combinations

import pytest

from nextshelf.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    collect_by_id,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted

BENCHMARK_SCHEMA = "item_id long, text string"


def overlaps_by_brute_force(text, items):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    overlaps = []
    for item_id, item in items.items():
        item = (item or "").split()
        window_size, min_matches = (
            (13, 11) if len(item) >= 13 else (len(item), max(len(item), 8))
        )
        for offset in range(-len(item), len(tokens)):
            aligned = range(max(-offset, 0), min(len(item), len(tokens) - offset))
            matches = [i for i in aligned if tokens[offset + i] == item[i]]
            starts = (
                range(aligned.start, aligned.stop - window_size + 1)
                if len(matches) >= min_matches
                else ()
            )
            windows = [
                [i for i in matches if start <= i < start + window_size]
                for start in starts
            ]
            if hits := [
                i
                for positions in windows
                if len(positions) >= min_matches
                for i in positions
            ]:
                n_matches = sum(min(hits) <= i <= max(hits) for i in matches)
                overlaps.append(
                    (offset + min(hits), offset + max(hits) + 1, item_id, n_matches)
                )
    return sorted(overlaps)


def test_overlaps_match_brute_force(spark, either_plan):
    rng = random.Random(0)
    items = dict(
        enumerate([prose(1, 13), prose(2, 40), prose(3, 9), prose(4, 5), None, ""])
    )
    items[6] = " ".join(rng.choices("ab", k=30))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            replace_words(items[0], *positions)
            for positions in combinations(range(13), 2)
        ),
        *(replace_words(items[0], 1, 5, 9), " ".join(items[0].split()[1:])),
        *(
            f"{prose(n, n)} {replace_words(items[1], *range(0, 40, n))}."
            for n in range(2, 15)
        ),
        *(items[1].upper().replace(" ", ",\n"), f"{items[1]} {items[0]} {items[1]}"),
        *(
            items[2],
            replace_words(items[2], 4),
            items[3],
            f"{prose(5, 20_000)} {items[1]}",
        ),
        *(" ".join(rng.choices("ab", k=40)) for _ in range(10)),
    ]
    benchmark_df = make_dataframe(spark, items.items(), BENCHMARK_SCHEMA)
    overlaps_df = find_overlaps(documents(spark, enumerate(texts)), benchmark_df)
    expected = {i: overlaps_by_brute_force(text, items) for i, text in enumerate(texts)}
    assert collect_by_id(overlaps_df, "overlaps") == expected
    assert sum(map(bool, expected.values())) > 90
    assert_no_python_or_cross_join(overlaps_df)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    item = prose(1, 20)
    benchmark_df = make_dataframe(spark, [(None, item), (None, item)], BENCHMARK_SCHEMA)
    rows = [
        (None, item),
        (None, "clean"),
        (1, item),
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "overlaps", "_overlaps", "tokens", "_found"
    )
    assert collect_sorted(drop_contaminated(docs, benchmark_df)) == [
        r for r in collect_sorted(docs) if r[1] != item
    ]
    contaminated_row = (
        find_overlaps(docs, benchmark_df).filter(docs.text == item).first()
    )
    assert contaminated_row.overlaps == [(0, 20, None, 20)]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, prose(1, 20))])
    benchmark_df = make_dataframe(spark, [], BENCHMARK_SCHEMA)
    assert drop_contaminated(docs, benchmark_df).count() == 1
    single_item_df = docs.withColumnRenamed("doc_id", "item_id")
    assert drop_contaminated(docs.limit(0), single_item_df).count() == 0


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("######",))
