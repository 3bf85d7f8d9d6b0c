import pytest
from pyspark.sql import functions as F

from nextshelf.operators import splits
from nextshelf.operators.interactions import (
    active_users,
    filter_valid_reads,
    restrict_to_users,
)
from nextshelf.operators.splits import SplitRule
from nextshelf.queries import splitting
from nextshelf.queries.dataset import Dataset
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    run_sql,
    settings,
    collect_sorted,
)

HALF_SAMPLE_RULE = SplitRule(fraction=0.5)


def test_sample_draw_matches_known_values(spark):
    draws = spark.range(3).toDF("user_id").select(splits.sample_draw()).collect()
    assert [draw for (draw,) in draws] == pytest.approx(
        [0.889689, 0.093693, 0.339886], abs=1e-6
    )


def test_splits_are_disjoint_and_cover_the_sample(spark, odd_dir):
    log_df = Dataset(spark, odd_dir).log
    splits_df = splits.prepare_splits(log_df, HALF_SAMPLE_RULE)
    sample_df = splits.sample_users(
        restrict_to_users(filter_valid_reads(log_df), active_users(log_df)),
        HALF_SAMPLE_RULE,
    )
    assert_same_rows(splits_df.drop("split"), sample_df)
    assignments = set(collect_sorted(splits_df.select("user_id", "book_id", "split")))
    assert len(assignments) == len({row[:2] for row in assignments})
    split_users = {
        name: {user for user, _, split in assignments if split == name}
        for name in splits.SPLITS
    }
    assert (
        split_users["val"]
        and split_users["test"]
        and not split_users["val"] & split_users["test"]
    )


def test_splits_depend_on_seed_but_not_partitioning(spark, odd_dir):
    log_df = Dataset(spark, odd_dir).log.select("user_id", "book_id", "is_read")
    baseline = collect_sorted(splits.prepare_splits(log_df, HALF_SAMPLE_RULE))
    assert (
        collect_sorted(splits.prepare_splits(log_df.repartition(5), HALF_SAMPLE_RULE))
        == baseline
    )
    assert (
        collect_sorted(splits.prepare_splits(log_df, SplitRule(fraction=0.5, seed=1)))
        != baseline
    )


def test_split_fractions_match_rule(spark):
    rule = SplitRule(weights=(5, 4, 1), holdout=0.2)
    df = spark.range(20_000).select(
        F.col("id").alias("user_id"), F.col("id").alias("book_id")
    )
    fractions = {
        name: n / 20_000 for name, n in df.groupBy(rule.split()).count().collect()
    }
    assert fractions == pytest.approx(
        {"train": 0.9, "val": 0.08, "test": 0.02}, abs=0.01
    )


@pytest.mark.parametrize(
    "wrong", [{"fraction": 2}, {"weights": (1, -1, 1)}, {"weights": (1, 1)}]
)
def test_split_rule_rejects_invalid_arguments(wrong):
    with pytest.raises(ValueError):
        SplitRule(**wrong)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (splitting.holdout_exact_half, splitting.HOLDOUT_EXACT_HALF_SQL),
        (splitting.holdout_latest, splitting.HOLDOUT_LATEST_SQL),
    ],
    ids=["exact half", "latest"],
)
def test_ordered_holdouts_match_sql_when_users_span_partitions(
    spark, odd_dir, query, statement
):
    small_partitions_conf = {
        "spark.nextshelf.groupRows": 35,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, LARGE_SCALE_CONF | small_partitions_conf):
        assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, statement))
