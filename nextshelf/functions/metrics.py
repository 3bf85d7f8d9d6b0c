"""Rating error and ranking metrics.

The ranking expressions read two per-user columns: ``hits``, the ascending 1-based ranks of
relevant books in the user's recommendations, and ``n_relevant``, the number of relevant books. A
user without relevant books scores zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_error(prediction: str | Column = "prediction") -> Column:
    error = (F.col(prediction) if isinstance(prediction, str) else prediction) - F.col(
        "rating"
    )
    return error * error


def rmse(prediction: str | Column = "prediction") -> Column:
    """Aggregate the root mean squared error over rows with a non-null prediction and rating."""
    return F.sqrt(F.avg(squared_error(prediction)))


def hits_at_k(k: int | Column) -> Column:
    return F.filter("hits", lambda rank: rank <= k)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.when(F.col("n_relevant") > 0, numerator / denominator).otherwise(0.0)


def _dcg(ranks: Column) -> Column:
    return _array_sum(F.transform(ranks, lambda rank: 1 / F.log2(rank + 1)))


def average_precision() -> Column:
    """Sum the precision at each hit in the full list and divide by the total relevant book count."""
    precisions = F.transform("hits", lambda rank, i: (i + 1) / rank)
    return _ratio_or_zero(_array_sum(precisions), F.col("n_relevant"))


def ndcg(k: int | Column) -> Column:
    """Return the normalized discounted cumulative gain at ``k``, using binary relevance."""
    ideal_ranks = F.sequence(
        F.lit(1), F.greatest(F.least("n_relevant", F.lit(k)), F.lit(1))
    )
    return _ratio_or_zero(_dcg(hits_at_k(k)), _dcg(ideal_ranks))


def precision(k: int | Column) -> Column:
    """Return precision at ``k``. The denominator is ``k`` even if the list is shorter."""
    return F.size(hits_at_k(k)) / k


def recall(k: int | Column) -> Column:
    return _ratio_or_zero(F.size(hits_at_k(k)), F.col("n_relevant"))
