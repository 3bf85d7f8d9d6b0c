from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextshelf.llm.corpus import tiered_curriculum
from nextshelf.llm.mixing import Curriculum, plan_mix, build_training_sequence
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted


def test_targets_are_capped_redistributed_and_met_within_tolerance(spark, either_plan):
    n_docs = {"Z": 300, "a": 3, "b": 25, "é": 60, None: 12}
    sources = [source for source, n in n_docs.items() for _ in range(n)]
    docs = documents(
        spark, ((i, "word " * (5 + i % 11), None, s) for i, s in enumerate(sources))
    )
    plan_df = plan_mix(docs, tiered_curriculum())
    rows = plan_df.collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += len(split_words(row.text))
        sampled_sizes[row.source] += row.size * len(row.positions)
    capped_targets = {source: 3 * source_sizes[source] for source in ("a", "b", None)}
    targets = capped_targets | dict.fromkeys(
        "Zé", (source_sizes.total() - sum(capped_targets.values())) / 2
    )
    assert {(r.source, r.source_size, r.target) for r in rows} == {
        (source, source_sizes[source], targets[source]) for source in n_docs
    }
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 15 / 2 for source in n_docs
    )
    assert max(len(row.positions) for row in rows) == 3
    assert collect_sorted(
        plan_mix(docs.repartition(5), tiered_curriculum())
    ) == collect_sorted(plan_df)
    assert_no_python_or_cross_join(plan_df)


def test_mix_follows_weight_schedules_throughout_training(spark):
    schedules = {"early": [4, 0, 0], "late": [0, 1, 4], "never": [0, 0, 0]}
    sources = [*schedules, "unlisted"]
    docs = documents(
        spark, ((i, "two words", None, sources[i % 4]) for i in range(2_000))
    )
    schedule_map = F.create_map(
        *(F.lit(part) for entry in schedules.items() for part in entry)
    )
    sequence = build_training_sequence(
        docs, Curriculum(schedule_map[F.col("source")], budget=0.5)
    ).collect()

    assert [row.position for row in sequence] == sorted(
        row.position for row in sequence
    )
    assert Counter(row.source for row in sequence) == {"early": 400, "late": 600}
    for progress in (0.1, 0.3, 0.5, 0.8):
        cumulative_counts = Counter(
            row.source for row in sequence if row.position <= progress
        )
        grid = np.linspace(0, progress, 2_001)
        for source, weights in schedules.items():
            expected_count = 400 * np.trapezoid(
                np.interp(grid, [0, 0.5, 1], weights), grid
            )
            assert abs(cumulative_counts[source] - expected_count) <= 0.51


def test_handles_edge_case_texts_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b"),
        (8, "c"),
        (8, "c"),
        (9, "long " * 50_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "_size", "_plan", "weight", "stretch"
    )
    plan_df = plan_mix(docs, tiered_curriculum())
    assert plan_df.columns == [*docs.columns, "source_size", "target", "positions"]
    actual = Counter(
        (r.doc_id, r.size, len(r.positions), r._size) for r in plan_df.collect()
    )
    assert actual == Counter(
        (i, len(split_words(text)), int(bool(split_words(text))), "my _size")
        for i, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        build_training_sequence(documents(spark, []), tiered_curriculum()).count() == 0
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(Exception, match="none of them negative"):
        plan_mix(documents(spark, [(1, "a")]), Curriculum(F.lit([1, -1])))
