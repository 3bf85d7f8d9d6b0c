import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from nextshelf.plans.handover import release_splits
from nextshelf.queries.dataset import Dataset
from nextshelf.sources import files
from nextshelf.sources.releases import Releases
from tests.support import assert_same_rows, run_sql

TABLE_NAMES = ("train", "val")


def make_tables(spark, *range_args):
    return {name: spark.range(*range_args) for name in TABLE_NAMES}


def read_released_ids(release_dir):
    return [
        sorted(pq.read_table(release_dir / f"{name}.parquet")["id"].to_pylist())
        for name in TABLE_NAMES
    ]


def test_publish_archives_replaced_tables_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    releases = Releases(spark, tmp_path)
    releases.publish(make_tables(spark, 3))
    releases.publish(make_tables(spark, 5, 7))
    assert read_released_ids(tmp_path) == [[5, 6]] * 2
    assert (
        read_released_ids(next(tmp_path.glob("_releases/v2-*/replaced")))
        == [[0, 1, 2]] * 2
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_publish_refuses_to_overwrite_unmanaged_table(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "val.parquet"))
    with pytest.raises(ValueError, match="not from an earlier release"):
        Releases(spark, tmp_path).publish(make_tables(spark, 3))
    assert [path.name for path in tmp_path.iterdir()] == ["val.parquet"]


def test_failed_write_preserves_previous_release(spark, tmp_path):
    releases = Releases(spark, tmp_path)
    releases.publish(make_tables(spark, 2))
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("long").alias("id")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        releases.publish({"train": spark.range(9), "val": failing_df})
    assert read_released_ids(tmp_path) == [[0, 1]] * 2


@pytest.mark.parametrize("renames_done", range(4))
def test_retry_after_interruption_publishes_latest_release(
    spark, tmp_path, monkeypatch, renames_done
):
    releases = Releases(spark, tmp_path)
    remaining_renames = [files.rename] * renames_done
    releases.publish(make_tables(spark, 2))

    def rename_or_interrupt(*args):
        if not remaining_renames:
            raise InterruptedError
        remaining_renames.pop()(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", rename_or_interrupt)
        releases.publish(make_tables(spark, 5, 7))
    releases.publish(make_tables(spark, 5, 7))
    assert read_released_ids(tmp_path) == [[5, 6]] * 2


def test_released_splits_preserve_values_without_leaking_train_pairs(
    spark, odd_dir, tmp_path
):
    data = Dataset(spark, odd_dir)
    release_splits(
        spark, data.log_path, data.val_path, data.test_path, tmp_path, data.feed_path
    )
    train_sql = """
        FROM (FROM interactions UNION ALL
              SELECT * EXCLUDE (event_id, logged_at) FROM (SELECT DISTINCT * FROM interaction_feed))
        WHERE is_read = 1 AND user_id IS NOT NULL AND book_id IS NOT NULL"""
    assert_same_rows(run_sql(tmp_path, "FROM train"), run_sql(odd_dir, train_sql))
    for split in ("val", "test"):
        expected_sql = (
            f"FROM {split}_ratings ANTI JOIN ({train_sql}) USING (user_id, book_id)"
        )
        assert_same_rows(
            run_sql(tmp_path, f"FROM {split}"), run_sql(odd_dir, expected_sql)
        )
