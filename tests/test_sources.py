from pathlib import Path
from types import SimpleNamespace

import pytest

from nextshelf.sources import files, scratch
from nextshelf.sources.keyed_table import MAX_LAYERS, KeyedTable
from nextshelf.sources.models import load_model, save_model
from nextshelf.sources.tables import (
    SchemaError,
    publish_table,
    publish_tables,
    read_interactions,
    read_table,
)
from nextshelf.sources.versions import VersionedOutput
from tests.support import make_dataframe, make_model, collect_sorted


@pytest.mark.parametrize(
    "schema",
    [
        "user_id bigint, is_read int, rating int",
        "user_id bigint, book_id bigint, is_read int, rating string",
        "user_id bigint, book_id bigint, is_read boolean, rating int",
    ],
)
def test_read_interactions_rejects_missing_or_mistyped_columns(spark, tmp_path, schema):
    publish_table(make_dataframe(spark, [], schema), str(tmp_path))
    with pytest.raises(SchemaError):
        read_interactions(spark, str(tmp_path))


def test_publish_replaces_tables_atomically(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    publish_tables({"a": spark.range(1), "b": spark.range(1)}, str(tmp_path))
    with pytest.raises(InterruptedError), VersionedOutput(
        spark, str(tmp_path)
    ).publish() as version:
        spark.range(5).write.parquet(f"{version.path}/a.parquet")
        raise InterruptedError
    assert read_table(spark, f"{tmp_path}/a.parquet").count() == 1
    publish_tables({"a": spark.range(2), "b": spark.range(3)}, str(tmp_path))
    assert [
        read_table(spark, f"{tmp_path}/{name}.parquet").count() for name in "ab"
    ] == [2, 3]
    assert (tmp_path / "notes.txt").exists()


def test_current_returns_latest_version(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    assert output.current() is None
    for number in range(1, 13):
        with output.publish(step=number):
            pass
        assert (output.current().number, output.current().notes) == (
            number,
            {"step": number},
        )


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileExistsError), output.publish(by="slow"):
        with output.publish(by="quick"):
            pass
    assert output.current().notes == {"by": "quick"}


@pytest.mark.parametrize("base_rows", [3, 20_000])
def test_layer_compaction_preserves_upserts(spark, tmp_path, base_rows):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = dict.fromkeys(range(base_rows))
    table.upsert(
        make_dataframe(spark, expected.items(), "key bigint, value bigint").coalesce(1)
    )
    for step in range(MAX_LAYERS + 1):
        updates = {0: step, -step - 1: step, 1 + step % 2: None if step % 3 else step}
        table.upsert(
            make_dataframe(spark, updates.items(), "key bigint, value bigint").coalesce(
                1
            )
        )
        expected |= updates
    assert collect_sorted(table.read()) == sorted(expected.items())
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {
        Path(path).name for path in VersionedOutput(spark, str(tmp_path)).superseded()
    }
    assert len(active_dirs) < MAX_LAYERS
    assert superseded_dirs == {path.name for path in tmp_path.glob("v*")} - active_dirs


def test_load_model_rejects_mismatched_ranks(spark, tmp_path):
    save_model(make_model(spark, {1: [1, 2]}, {1: [1, 2, 3]}), str(tmp_path))
    with pytest.raises(SchemaError):
        load_model(spark, str(tmp_path))


def test_scratch_tables_use_checkpoint_dir_and_support_scoped_cleanup(spark):
    unscoped_table = scratch.ScratchTable(spark.range(4))
    with scratch.short_lived(spark):
        scoped_table = scratch.ScratchTable(spark.range(0))
        assert files.exists(spark, scoped_table.path)
    assert (unscoped_table.count, scoped_table.count) == (4, 0)
    assert (
        Path(scratch.get_checkpoint_folder(spark)) in Path(unscoped_table.path).parents
    )
    assert files.exists(spark, unscoped_table.path) and not files.exists(
        spark, scoped_table.path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
