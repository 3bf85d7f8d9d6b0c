"""Publish vectors, id dictionaries and recommendations for downstream systems."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from nextshelf.concurrency import map_concurrently
from nextshelf.model import SIDES
from nextshelf.operators.als import AlsSettings, train_recommender
from nextshelf.operators.dictionaries import extend_dictionary
from nextshelf.operators.interactions import (
    filter_read,
    filter_valid_reads,
    replace_ids_with_handles,
)
from nextshelf.operators.recommend import (
    SHOWN_BOOKS,
    explode_recommendations,
    recommend,
    recommend_approx,
    recommend_subset,
)
from nextshelf.operators.reranking import Candidates, fit_reranker
from nextshelf.operators.search.index import load_index
from nextshelf.operators.vectors import subset_vectors, with_norms
from nextshelf.plans.training import read_training
from nextshelf.sources.models import load_dictionary, load_model
from nextshelf.sources.tables import (
    publish_table,
    publish_tables,
    read_ratings,
    read_table,
)
from nextshelf.sources.versions import resolve_data_path


def export_factors(
    spark: SparkSession, model_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Publish a model's vectors and their norms as ``users`` and ``books``, sorted by raw id."""
    model = load_model(spark, model_path)
    tables = {
        name: with_norms(vectors)
        .select(vectors.key, "idx", "features", "norm")
        .sort(vectors.key)
        for name, vectors in (("users", model.users), ("books", model.books))
    }
    return publish_tables(tables, output_dir)


def extend_dictionaries(
    spark: SparkSession, feed_path: str, model_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Publish a model's ``user_index`` and ``book_index`` with the feed's new ids added."""
    columns = ("event_id", "user_id", "book_id", "is_read")
    events_df = (
        filter_valid_reads(read_table(spark, feed_path, columns))
        .select(*columns)
        .distinct()
    )
    resolved_path = resolve_data_path(spark, model_path)

    def extend_side(side: str) -> tuple[str, DataFrame]:
        dictionary = load_dictionary(spark, resolved_path, side)
        return f"{side}_index", extend_dictionary(dictionary, events_df, f"{side}_id")

    return publish_tables(dict(map_concurrently(spark, extend_side, SIDES)), output_dir)


def write_recommendations(
    spark: SparkSession,
    model_path: str,
    output_dir: str,
    k: int = SHOWN_BOOKS,
    users_path: str | None = None,
    log_path: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """Publish the top ``k`` books for every user, or only for the users at ``users_path``.

    With ``log_path``, books already read are excluded. With ``index_path`` instead, the saved index
    is used for approximate search; it is rejected if it does not match the model's book vectors.
    """
    if log_path and index_path:
        raise ValueError(
            "only exact search can leave out read books; give a log or an index"
        )
    model = load_model(spark, model_path)
    users, seen_df = model.users, None
    if users_path:
        users = subset_vectors(users, read_table(spark, users_path, ["user_id"]))
    if log_path:
        seen_df = filter_read(
            read_table(spark, log_path, ("user_id", "book_id", "is_read"))
        )
    if index_path:
        recs_df = recommend_approx(
            users, load_index(spark, index_path, of=model.books), k
        )
    else:
        recs_df = recommend(users, model.books, k, seen_df)
    return publish_table(explode_recommendations(recs_df), output_dir)


def write_reranked(
    spark: SparkSession,
    model_path: str,
    log_path: str,
    val_path: str,
    users_path: str,
    output_dir: str,
    k: int = SHOWN_BOOKS,
) -> DataFrame:
    """Publish ``k`` unread books per known user at ``users_path``, ordered by a reranker trained on
    the ratings at ``val_path``. Only the ids are read from the users table, and the reranker's
    weights are saved in the output metadata."""
    log_df = read_table(spark, log_path, ("user_id", "book_id", "is_read"))
    val_df = read_ratings(spark, val_path)
    users_df = read_table(spark, users_path, ["user_id"]).select("user_id")
    candidates = Candidates(load_model(spark, model_path), log_df)
    reranker = fit_reranker(candidates.of(val_df), val_df)
    return publish_table(
        reranker.best(candidates.of(users_df), k), output_dir, weights=asdict(reranker)
    )


def recommend_by_handle(
    spark: SparkSession,
    train_path: str,
    users_path: str,
    user_map_path: str,
    output_dir: str,
    k: int = SHOWN_BOOKS,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train a model keyed by user handle and publish ``k`` books for each user at ``users_path``.

    Handles are matched exactly, and ids that share a handle are treated as one user.
    """
    user_map_df = read_table(spark, user_map_path, ("user_id", "user_handle"))
    users_df = replace_ids_with_handles(
        read_table(spark, users_path, ["user_id"]), user_map_df
    )
    model = train_recommender(
        replace_ids_with_handles(read_training(spark, train_path), user_map_df),
        settings,
    )
    recs_df = explode_recommendations(recommend_subset(model, users_df, k))
    return publish_table(
        recs_df.withColumnRenamed("user_id", "user_handle"), output_dir
    )
