"""Double-precision vector arithmetic on array columns. Null vectors return null.

These deliberately use higher-order array functions. Unrolling the sums element by element makes
the generated methods too large for the JVM to compile, which slows the whole stage tenfold.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    products = f"zip_with(`{left}`, `{right}`, (x, y) -> double(x) * y)"
    return F.expr(f"aggregate({products}, 0D, (total, product) -> total + product)")


def squared_norm(vector: str) -> Column:
    return F.expr(f"aggregate(`{vector}`, 0D, (total, x) -> total + double(x) * x)")


def norm(vector: str) -> Column:
    return F.sqrt(squared_norm(vector))


def is_zero(vector: str) -> Column:
    return F.expr(f"forall(`{vector}`, x -> x = 0)")


def l2_normalize(vector: str) -> Column:
    """Scale ``vector`` to unit L2 norm, leaving zero vectors unchanged."""
    norms = F.array_repeat(norm(vector), F.size(vector))
    return F.zip_with(vector, norms, lambda x, n: F.when(n > 0, x / n).otherwise(0.0))


def append_coordinate(vector: str, value: Column) -> Column:
    """Cast ``vector`` to doubles and append ``value``."""
    return F.concat(F.col(vector).cast("array<double>"), F.array(value))
