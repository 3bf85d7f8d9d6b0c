"""Tests for executor disk usage during fitting and search, using synthetic vectors and ratings."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pytest
from nextshelf.operators.reranking import Candidates, fit_reranker
from nextshelf.queries import fitting
from nextshelf.queries.dataset import Dataset
from nextshelf.sources.models import MODEL_TABLES
from tests.support import assert_same_rows, make_dataframe, make_model, settings

N_IDS, RANK = 1_600, 20
VECTOR_BYTES = 2 * N_IDS * RANK * 8
MANY_TILES_CONF = {
    "spark.nextshelf.broadcastValues": 10_000,
    "spark.nextshelf.tileVectors": 100,
}
TIMING_COLUMNS = "build_seconds", "query_seconds"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("made_up")
    rng = np.random.default_rng(3)
    users, books = (
        dict(enumerate(factors)) for factors in rng.normal(size=(2, N_IDS, RANK))
    )
    model = make_model(spark, users, books)
    for name in MODEL_TABLES:
        getattr(model, name).write.parquet(f"{data_dir}/{name}.parquet")
    rows = [(n % N_IDS, int(rng.integers(N_IDS)), 1, n % 6) for n in range(2 * N_IDS)]
    ratings = make_dataframe(
        spark, rows, "user_id long, book_id long, is_read int, rating int"
    )
    ratings.write.parquet(f"{data_dir}/interactions.parquet")
    dataset = Dataset(spark, str(data_dir))
    dataset.log = spark.read.parquet(dataset.log_path)
    return dataset


def track_shuffle_bytes(spark) -> Callable[[], int]:
    """Return a function that sums the sizes, in bytes, of shuffle files created since this call."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in block_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def get_file_size(path: Path) -> int:
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_file_size, list_shuffle_files() - existing_files))


def test_candidates_are_shuffled_only_as_arrays(spark, data):
    candidates_per_source = 200

    def rerank():
        candidates = Candidates(data.model, data.log, candidates_per_source).of(
            data.log
        )
        return fit_reranker(candidates, data.log).best(candidates).drop("score")

    broadcast_result = rerank().toArrow()
    with settings(
        spark, MANY_TILES_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        get_shuffle_bytes = track_shuffle_bytes(spark)
        tiled_result = rerank()
        assert_same_rows(tiled_result, broadcast_result)
    assert get_shuffle_bytes() < 64 * N_IDS * candidates_per_source
