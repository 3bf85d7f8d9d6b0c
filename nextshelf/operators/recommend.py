"""Top-k recommendations and nearest neighbours, keyed by raw ids.

Recommendations are rows ``(user_id, book_ids, scores)`` with arrays sorted by descending score.
``explode_recommendations`` converts them to one row per user and book.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.vectors import dot
from nextshelf.model import FactorModel, Vectors
from nextshelf.operators.interactions import (
    book_readers,
    distinct_pairs,
    distinct_users,
    filter_read,
    filter_relevant,
    restrict_to_users,
)
from nextshelf.operators.joins import lookup_join, repartition_evenly
from nextshelf.operators.search.index import CellIndex, build_index
from nextshelf.operators.search.top_k import approximate_top_k, exact_top_k, ranked
from nextshelf.operators.vectors import (
    normalize_nonzero_vectors,
    subset_vectors,
    normalize_vectors,
    filter_unknown_ids,
)
from nextshelf.sources.scratch import materialize

# Default recommendation counts for model evaluation and for display to a user.
EVALUATED_BOOKS = 500
SHOWN_BOOKS = 10

LIST_COLUMNS = ("user_id", "book_ids", "scores")


def recommend(
    users: Vectors, books: Vectors, k: int, seen: DataFrame | None = None
) -> DataFrame:
    """Return the exact top ``k`` books per user, excluding only the pairs in ``seen``."""
    return exact_top_k(users, books, k, seen).toDF(*LIST_COLUMNS)


def recommend_all(
    model: FactorModel, k: int = EVALUATED_BOOKS, seen: DataFrame | None = None
) -> DataFrame:
    """Return exact recommendations for every user in the model."""
    return recommend(model.users, model.books, k, seen)


def recommend_subset(
    model: FactorModel,
    users: DataFrame,
    k: int = EVALUATED_BOOKS,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return exact recommendations for each distinct user in ``users`` known to the model."""
    return recommend(subset_vectors(model.users, users), model.books, k, seen)


def recommend_approx(
    users: Vectors,
    index: CellIndex,
    k: int = EVALUATED_BOOKS,
    probes: int | None = None,
) -> DataFrame:
    """Return approximate recommendations by probing the book index cells nearest to each user."""
    return approximate_top_k(users, index, k, probes).toDF(*LIST_COLUMNS)


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode recommendations into rows ``(user_id, rank, book_id, score)``."""
    results = recommendations.select(*LIST_COLUMNS).toDF("query", "items", "scores")
    return ranked(results, "user_id", "book_id")


def select_recommended_ids(recommendations: DataFrame) -> DataFrame:
    """Select each user's book ids as the array ``predicted``, in rank order and without scores."""
    return recommendations.select("user_id", F.col("book_ids").alias("predicted"))


def find_nearest_books(
    users: Vectors, index: CellIndex, k: int, probes: int | None = None
) -> DataFrame:
    """Return ``(user_id, rank, book_id, distance)`` by cosine distance in the augmented space."""
    results = approximate_top_k(normalize_vectors(users), index, k, probes)
    cosine = F.try_divide("score", index.cells.agg(F.max("longest")).scalar())
    neighbours = ranked(results, "user_id", "book_id")
    return neighbours.withColumn("distance", 1 - F.coalesce(cosine, F.lit(0.0))).drop(
        "score"
    )


def find_similar_vectors(
    vectors: Vectors, k: int = SHOWN_BOOKS, exact: bool = True
) -> DataFrame:
    """Find each non-zero vector's ``k`` nearest neighbours by ``cosine``, excluding itself."""
    unit_vectors = normalize_nonzero_vectors(vectors)
    if exact:
        results = exact_top_k(unit_vectors, unit_vectors, k + 1)
    else:
        results = approximate_top_k(unit_vectors, build_index(unit_vectors), k + 1)
    neighbours = F.filter(
        F.arrays_zip("items", "scores"), lambda hit: hit["items"] != F.col("query")
    )
    trimmed = results.select("query", F.slice(neighbours, 1, k).alias("hits"))
    results = trimmed.select("query", "hits.items", "hits.scores")
    return ranked(results, vectors.key, f"other_{vectors.key}", "cosine")


def book_audiences(
    model: FactorModel, shelved: DataFrame, k: int = SHOWN_BOOKS
) -> DataFrame:
    """Return the ``k`` highest-scoring users per book, excluding the pairs in ``shelved``."""
    return ranked(
        exact_top_k(model.books, model.users, k, shelved), "book_id", "user_id"
    )


def get_popular_books(log: DataFrame, k: int) -> DataFrame:
    """Return one row whose ``book_ids`` are the ``k`` books with the most distinct readers."""
    top_books = book_readers(log).orderBy(F.desc("n_readers"), "book_id").limit(k)
    sorted_books = F.sort_array(
        F.collect_list(F.struct(-F.col("n_readers"), "book_id"))
    )
    return top_books.agg(sorted_books["book_id"].alias("book_ids"))


def recommend_with_fallback(
    model: FactorModel, users: DataFrame, log: DataFrame, k: int = SHOWN_BOOKS
) -> DataFrame:
    """Recommend books to all ``users``, falling back to the most popular for cold-start users."""
    personalized = explode_recommendations(
        recommend_subset(model, users, k)
    ).withColumn("source", F.lit("model"))
    fallback = (
        filter_unknown_ids(model.users, distinct_users(users))
        .withColumn("book_ids", get_popular_books(log, k).scalar())
        .select("user_id", F.posexplode("book_ids"))
        .select(
            "user_id",
            F.col("pos") + 1,
            "col",
            F.lit(None).cast("double"),
            F.lit("popular"),
        )
    )
    return personalized.union(fallback)


def explain_recommendations(
    model: FactorModel, recommendations: DataFrame, log: DataFrame
) -> DataFrame:
    """For each recommendation, find the most similar book that the user has read and liked."""
    books = normalize_nonzero_vectors(model.books)
    exploded = explode_recommendations(recommendations).drop("score")
    recommended = materialize(
        lookup_join(exploded, books.for_join("shown_vector"), "book_id", "left")
    )
    likes = restrict_to_users(filter_relevant(filter_read(log)), recommended)
    likes = repartition_evenly(distinct_pairs(likes), "user_id", "book_id")
    liked_vectors = lookup_join(likes, books.for_join("liked_vector"), "book_id")
    recommended_vectors = recommended.filter(F.col("shown_vector").isNotNull()).drop(
        "book_id"
    )
    cosine = dot("liked_vector", "shown_vector")
    most_similar = (
        lookup_join(liked_vectors, recommended_vectors, "user_id")
        .select(
            "user_id",
            "rank",
            F.struct((-cosine).alias("gap"), "book_id").alias("reason"),
        )
        .groupBy("user_id", "rank")
        .agg(F.min("reason").alias("reason"))
    )
    return recommended.join(most_similar, ["user_id", "rank"], "left").select(
        *exploded.columns,
        F.col("reason.book_id").alias("because_book_id"),
        (-F.col("reason.gap")).alias("cosine"),
    )


def compute_book_exposure(
    model: FactorModel, recommendations: DataFrame, log: DataFrame
) -> DataFrame:
    """Compute recommendation count, best and mean rank, and reader count per book in the model."""
    exposure = (
        recommendations.select(F.posexplode("book_ids").alias("pos", "book_id"))
        .groupBy("book_id")
        .agg(
            F.count("*").alias("n_lists"),
            (F.min("pos") + 1).alias("best_rank"),
            F.avg(F.col("pos") + 1).alias("mean_rank"),
        )
    )
    return (
        model.books.table.select("book_id")
        .join(exposure, "book_id", "left")
        .join(book_readers(log), "book_id", "left")
        .fillna(0, ["n_lists", "n_readers"])
    )
