import pyarrow.parquet as pq
import pytest

from nextshelf.cli import main
from nextshelf.queries.dataset import Dataset
from nextshelf.sources.tables import read_table


def run(capsys, *args) -> str:
    assert main([str(arg) for arg in args]) == 0
    return capsys.readouterr().out


def test_end_to_end_from_raw_log_to_recommendations(spark, odd_dir, tmp_path, capsys):
    log = Dataset(spark, odd_dir).log_path
    splits = tmp_path / "splits"
    model = tmp_path / "model"
    train, val, test = (splits / f"{name}.parquet" for name in ("train", "val", "test"))
    assert "active" in run(
        capsys, "prepare", log, splits, "--fraction", 1, "--weights", 2, 1, 1
    )
    assert "saved" in run(capsys, "train", train, model, "--rank", 2, "--iterations", 2)
    assert "mean_ap" in run(
        capsys, "tune", train, val, "--ranks", 2, "--regs", 0.1, "--k", 5
    )
    assert "rmse" in run(capsys, "evaluate", test, model, "--k", 5)
    assert "query_seconds" in run(
        capsys, "retrieve", test, model, "approx", 5, "--probes", 2
    )
    filter_args = "--users", test, "--unread-in", log
    run(capsys, "recommend", model, tmp_path / "lists", "--k", 3, *filter_args)
    assert (
        read_table(spark, str(tmp_path / "lists")).agg({"rank": "max"}).first()[0] == 3
    )


def test_runs_streams_and_queries_by_name(spark, odd_dir, tmp_path, capsys):
    feed = Dataset(spark, odd_dir).feed_path
    assert "mean_rating" in run(
        capsys, "stream", "book-ratings", feed, tmp_path / "job"
    )
    assert main(["stream", "daily-error", feed, str(tmp_path / "other")]) == 2
    assert "needs --model" in capsys.readouterr().err
    run(capsys, "query", "user_activity", odd_dir, "--output", tmp_path / "activity")
    assert "is_active" in read_table(spark, str(tmp_path / "activity")).columns


def test_path_command_prints_latest_version_for_external_readers(
    spark, odd_dir, tmp_path, capsys
):
    for fraction in (1, 0.5):
        run(
            capsys,
            "prepare",
            Dataset(spark, odd_dir).log_path,
            tmp_path,
            "--fraction",
            fraction,
        )
    path = run(capsys, "path", tmp_path / "train.parquet").strip()
    assert path.startswith(f"{tmp_path}/v2-")
    assert (
        len(pq.read_table(path))
        == read_table(spark, f"{tmp_path}/train.parquet").count()
    )


def test_rejects_index_built_for_another_model(
    spark, odd_dir, sample_dir, tmp_path, capsys
):
    run(capsys, "index", odd_dir, tmp_path / "index")
    assert (
        main(
            [
                "recommend",
                sample_dir,
                f"{tmp_path}/lists",
                "--index",
                f"{tmp_path}/index",
            ]
        )
        == 2
    )
    assert "other vectors" in capsys.readouterr().err


def test_runs_jobs_on_saved_model(spark, odd_dir, tmp_path, capsys):
    index, recommendations, extended = (
        tmp_path / name for name in ("index", "lists", "extended")
    )
    assert "70 books" in run(capsys, "index", odd_dir, index, "--cells", 3)
    assert "score" in run(
        capsys, "recommend", odd_dir, recommendations, "--k", 2, "--index", index
    )
    run(capsys, "extend", Dataset(spark, odd_dir).feed_path, odd_dir, extended)
    assert (
        read_table(spark, f"{extended}/user_index.parquet").filter("is_new").count() > 0
    )
    run(capsys, "extend", Dataset(spark, odd_dir).feed_path, extended, extended)
    assert (
        read_table(spark, f"{extended}/user_index.parquet").filter("is_new").count()
        == 0
    )
    assert run(capsys, "superseded", extended).startswith(f"{extended}/v1-")


def test_release_add_books_and_rerank_commands(spark, odd_dir, tmp_path, capsys):
    data = Dataset(spark, odd_dir)
    index = tmp_path / "index"
    model = tmp_path / "model"
    tables = data.log_path, data.val_path, data.test_path
    assert "rating_sum" in run(
        capsys, "release", *tables, tmp_path, "--feed", data.feed_path
    )
    run(capsys, "index", odd_dir, index)
    assert "91 books" in run(capsys, "add-books", data.feed_path, odd_dir, index, model)
    assert "n_readers" in run(
        capsys, "rerank", model, *tables, tmp_path / "lists", "--k", 2
    )


def test_rejects_table_without_rating_columns(spark, odd_dir, tmp_path, capsys):
    assert main(["train", Dataset(spark, odd_dir).user_map_path, str(tmp_path)]) == 2
    assert "lacks the column(s) book_id, rating" in capsys.readouterr().err


def test_rejects_missing_model(spark, odd_dir, tmp_path, capsys):
    assert main(["evaluate", Dataset(spark, odd_dir).test_path, str(tmp_path)]) == 2
    assert "there is no table at" in capsys.readouterr().err


@pytest.mark.parametrize("ending", [("False", "5"), ("exact", "0"), ("exact", "2.5")])
def test_rejects_unknown_method_or_invalid_k(ending):
    with pytest.raises(SystemExit):
        main(["retrieve", "held-out", "model", *ending])
