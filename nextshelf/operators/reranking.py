"""Two-stage recommendation: retrieve candidates by model score and popularity, then rerank them.

A rating model predicts what a user would like but not what they are likely to read, while
popularity captures only the latter. A logistic regression on held-out ratings weights the two.
"""

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.vectors import dot
from nextshelf.limits import require_positive_int, task_count
from nextshelf.model import FactorModel, Vectors
from nextshelf.operators.evaluation import relevant_pairs
from nextshelf.operators.interactions import book_readers, filter_valid_reads
from nextshelf.operators.joins import lookup_join, disable_broadcast
from nextshelf.operators.numbering import top_k_per_group
from nextshelf.operators.recommend import SHOWN_BOOKS
from nextshelf.operators.search.top_k import ExactSearch
from nextshelf.operators.vectors import filter_known_ids, subset_vectors
from nextshelf.sources.scratch import ScratchTable, materialize

CANDIDATES_PER_SOURCE = 500

# For training, candidates whose features match to this many decimals become one weighted row.
FEATURE_DECIMALS = 2

# Just enough regularization to keep the weights finite when the classes are separable.
REG_PARAM = 1e-6


class Candidates:
    """Generates candidates from the model's books that a user has not read in ``log``: the union of
    the top ``per_source`` by inner product and the top ``per_source`` by reader count.
    """

    def __init__(
        self,
        model: FactorModel,
        log: DataFrame,
        per_source: int = CANDIDATES_PER_SOURCE,
    ):
        self._per_source = require_positive_int(per_source, "per_source")
        self._users = model.users
        self._read = filter_valid_reads(log).select("user_id", "book_id")
        books_with_counts = model.books.named("features").join(
            book_readers(log), "book_id", "left"
        )
        books = ScratchTable(books_with_counts.fillna(0, "n_readers"))
        self._books = Vectors(books.rows, "book_id", model.rank, books.count)
        self._by_taste = ExactSearch(self._books, tag="n_readers")
        # A 1-D vector search keeps the popularity top-k exact however many books a user has read.
        self._by_readers = ExactSearch(_to_1d_vectors(self._books, F.col("n_readers")))

    def of(self, user_ids: DataFrame) -> DataFrame:
        """Return rows ``(user_id, book_id, model_score, n_readers)`` for the known ``user_ids``.

        Candidates are partitioned by user before being exploded, so later steps need no shuffle.
        """
        users = subset_vectors(self._users, user_ids)
        users = users.with_table(materialize(users.named("features")))
        seen = materialize(filter_known_ids(users, self._read).distinct())
        personalized = self._by_taste.top_k(users, self._per_source, seen)
        popular = self._by_readers.top_k(
            _to_1d_vectors(users, F.lit(1)), self._per_source, seen
        )
        popular = materialize(popular.select("query", F.col("items").alias("popular")))
        candidate_lists = (
            personalized.repartition(task_count(users.spark), "query")
            .join(disable_broadcast(popular), "query")
            .join(disable_broadcast(users.named("user_vector", "query")), "query")
        )

        # array_union keeps personalized books first, aligned with their scores and reader counts.
        pairs = candidate_lists.select(
            "*", F.posexplode(F.array_union("items", "popular"))
        ).select(
            F.col("query").alias("user_id"),
            F.col("col").alias("book_id"),
            F.get("scores", "pos").alias("known"),
            F.get("tags", "pos").alias("known_readers"),
            F.when(F.col("pos") >= F.size("scores"), F.col("user_vector")).alias(
                "user_vector"
            ),
        )
        score = F.coalesce("known", dot("user_vector", "features")).alias("model_score")
        n_readers = F.coalesce("known_readers", "n_readers").alias("n_readers")
        enriched = lookup_join(pairs, self._books_in(popular), "book_id", "left")
        return enriched.select("user_id", "book_id", score, n_readers)

    def _books_in(self, popular: DataFrame) -> DataFrame:
        """Build a lookup table of the books in ``popular``, broadcasting it if small enough.

        Users share nearly the same popular books, so the table stays small as the catalogue grows.
        """
        ids = popular.select(F.explode("popular").alias("book_id"))
        lookup = ScratchTable(subset_vectors(self._books, ids).table)
        is_small = replace(self._books, most_rows=lookup.count).is_small
        return F.broadcast(lookup.rows) if is_small else lookup.rows


@dataclass(frozen=True)
class Reranker:
    """Scores candidates by log odds of relevance. The defaults keep the rating model's order."""

    taste: float = 1.0
    popularity: float = 0.0
    intercept: float = 0.0

    def best(self, candidates: DataFrame, k: int = SHOWN_BOOKS) -> DataFrame:
        """Return each user's top ``k`` candidates with their ``rank`` and ``score``."""
        model_score, popularity = _feature_columns()
        score = self.intercept + self.taste * model_score + self.popularity * popularity
        scored = candidates.withColumn("score", score)
        top_k = top_k_per_group(
            scored,
            ["user_id"],
            [F.desc("score"), "book_id"],
            require_positive_int(k, "k"),
        )
        return top_k.select(
            "user_id", "rank", "book_id", "model_score", "n_readers", "score"
        )


def fit_reranker(candidates: DataFrame, ratings: DataFrame) -> Reranker:
    """Fit a reranker on all ``candidates``, labelling those rated highly in ``ratings`` as relevant.

    Returns the default reranker if all or none of the candidates are relevant.
    """
    relevant_books = F.collect_list("book_id").alias("relevant")
    relevant_by_user = relevant_pairs(ratings).groupBy("user_id").agg(relevant_books)
    # A hash join on user_id alone avoids shuffling or sorting the much larger candidates table.
    joined = candidates.join(relevant_by_user.hint("shuffle_hash"), "user_id", "left")
    label = F.when(F.array_contains("relevant", F.col("book_id")), 1.0).otherwise(0.0)
    labelled = joined.withColumn("label", label)
    rounded_features = F.array(
        *(F.round(feature, FEATURE_DECIMALS) for feature in _feature_columns())
    )
    examples = ScratchTable(
        labelled.groupBy("label", rounded_features.alias("features")).count(),
        has_both=F.min("label") < F.max("label"),
    )
    if not examples.measures["has_both"]:
        return Reranker()
    regression = LogisticRegression(
        weightCol="count", regParam=REG_PARAM, family="binomial"
    )
    model = regression.fit(
        examples.rows.withColumn("features", array_to_vector("features"))
    )
    return Reranker(*map(float, model.coefficients), model.intercept)


def _feature_columns() -> tuple[Column, Column]:
    return F.col("model_score"), F.log1p("n_readers")


def _to_1d_vectors(vectors: Vectors, value: Column) -> Vectors:
    features = F.array(value.cast("double")).alias("features")
    return replace(vectors, table=vectors.table.select(vectors.key, features), rank=1)
