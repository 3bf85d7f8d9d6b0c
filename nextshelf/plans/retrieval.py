"""Benchmark exact and approximate retrieval for runtime and ranking quality.

Unlike evaluation, these jobs count every relevant book, including those missing from the model.
"""

import math
import time
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.concurrency import map_concurrently
from nextshelf.limits import require_positive_int
from nextshelf.model import Vectors
from nextshelf.operators.evaluation import hits_in_lists, ranking_means, relevant_pairs
from nextshelf.operators.joins import disable_broadcast
from nextshelf.operators.recommend import EVALUATED_BOOKS, recommend, recommend_approx
from nextshelf.operators.search.index import build_index
from nextshelf.operators.vectors import subset_vectors
from nextshelf.sources.models import load_model
from nextshelf.sources.scratch import materialize
from nextshelf.sources.tables import read_ratings, create_report

METHODS = ("exact", "approx")
# Fractions of the index's cells to probe in approximate search.
PROBE_SHARES = (0.05, 0.15, 0.35)

Result = TypeVar("Result")


def retrieve(
    spark: SparkSession,
    held_out_path: str,
    model_path: str,
    method: str = "exact",
    k: int = EVALUATED_BOOKS,
    probes: int | None = None,
) -> DataFrame:
    """Retrieve ``k`` books per held-out user and return one row of ranking metrics and timings."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {', '.join(METHODS)}, got {method!r}")
    require_positive_int(k, "k")
    relevant, users, books = _load_inputs(spark, held_out_path, model_path)
    if method == "exact":
        recs, seconds = _timed(
            lambda: _materialize_without_scores(recommend(users, books, k))
        )
        timings = {"seconds": F.lit(seconds)}
    else:
        index, build_seconds = _timed(lambda: build_index(books))
        recs, seconds = _timed(
            lambda: _materialize_without_scores(
                recommend_approx(users, index, k, probes)
            )
        )
        timings = {
            "build_seconds": F.lit(build_seconds),
            "query_seconds": F.lit(seconds),
        }
    return hits_in_lists(recs, relevant).agg(*ranking_means(k)).withColumns(timings)


def compare_retrieval(
    spark: SparkSession,
    held_out_path: str,
    model_path: str,
    k: int = EVALUATED_BOOKS,
    probe_shares: Sequence[float] = PROBE_SHARES,
) -> DataFrame:
    """Return one row for exact search and one per probe count, all measured on the same users.

    ``recall`` is the fraction of the exact recommendations that a method also returns.
    """
    require_positive_int(k, "k")
    relevant, users, books = _load_inputs(spark, held_out_path, model_path)
    users = users.with_table(materialize(users.table))
    index, build_seconds = _timed(lambda: build_index(books))
    exact, seconds = _timed(
        lambda: _materialize_without_scores(recommend(users, books, k))
    )
    runs = [(exact, ("exact", None, None, 0.0, seconds))]
    for probes in sorted(
        {max(1, math.ceil(share * index.n_cells)) for share in probe_shares}
    ):
        recs, seconds = _timed(
            lambda: _materialize_without_scores(
                recommend_approx(users, index, k, probes)
            )
        )
        runs.append((recs, ("approx", probes, index.n_cells, build_seconds, seconds)))

    def evaluate_run(run: tuple[DataFrame, tuple]) -> tuple:
        recs, metadata = run
        metrics = hits_in_lists(recs, relevant).agg(*ranking_means(k)).first()
        return *metadata, _recall(recs, exact), *metrics

    schema = (
        "method string, probes int, n_cells int, build_seconds double, query_seconds double, "
        "recall double, n_users bigint, mean_ap double, ndcg double, precision_at_k double"
    )
    return create_report(spark, map_concurrently(spark, evaluate_run, runs), schema)


def _load_inputs(
    spark: SparkSession, held_out_path: str, model_path: str
) -> tuple[DataFrame, Vectors, Vectors]:
    relevant = relevant_pairs(read_ratings(spark, held_out_path))
    model = load_model(spark, model_path)
    return relevant, subset_vectors(model.users, relevant), model.books


def _materialize_without_scores(recs: DataFrame) -> DataFrame:
    """Drop the scores before materializing, as they dominate storage and no metric needs them."""
    return materialize(recs.drop("scores"))


def _timed(func: Callable[[], Result]) -> tuple[Result, float]:
    start_time = time.perf_counter()
    return func(), time.perf_counter() - start_time


def _recall(recs: DataFrame, exact: DataFrame) -> float | None:
    ground_truth = disable_broadcast(
        exact.select("user_id", F.col("book_ids").alias("wanted"))
    )
    n_hits = F.sum(F.size(F.array_intersect("book_ids", "wanted")))
    return (
        recs.join(ground_truth, "user_id")
        .agg(n_hits / F.sum(F.size("wanted")))
        .first()[0]
    )
