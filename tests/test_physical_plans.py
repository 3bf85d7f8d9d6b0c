"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from nextshelf.operators.joins import lookup_join
from nextshelf.operators.numbering import top_k_per_group
from nextshelf.queries import log, quality, splitting
from tests.support import LARGE_SCALE_CONF, settings

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.3,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100b",
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, id) AS user_id", "id"
    )
    counts_df = skewed_df.groupBy("user_id").count().filter("count < 5")
    joined_df = lookup_join(skewed_df, counts_df, "user_id", how)
    with settings(spark, LARGE_SCALE_CONF | AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(joined_df.groupBy("user_id").sum())


def test_top_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 3)
    plan = get_final_plan(top_k_per_group(df, ["group"], ["id"], 2))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_final_plan(log.active_users(spark, odd_dir))
    assert "EqualTo(is_read,1)" in plan
    assert "ReadSchema: struct<user_id:bigint,book_id:bigint,is_read:int>" in plan


def test_hash_based_holdout_avoids_shuffle(spark, odd_dir):
    assert "Exchange" not in get_final_plan(splitting.holdout_per_user(spark, odd_dir))


def test_evaluation_avoids_cross_joins_and_row_wise_python_udfs(spark, odd_dir):
    plan = get_final_plan(quality.evaluate_model(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
