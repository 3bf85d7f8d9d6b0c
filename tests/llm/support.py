"""Synthetic documents and shared helpers for the corpus tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.llm.text import WORD_PATTERN
from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "   x\x0by\x0cz\r\n", "😀 Größe İ \x00 ﬁn"]


def prose(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate random words from a vocabulary large enough to avoid accidental phrase overlap."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 6) for _ in range(n_words))
    return " ".join("".join(rng.choices(letters, k=length)) for length in lengths)


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions in ``text`` with placeholders."""
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text, lang, source)``, padding short rows with nulls."""
    return make_dataframe(spark, list(rows), DOCUMENT_SCHEMA)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names conflict with an operator's own columns."""
    return docs.withColumns(
        {name: F.lit(f"my {name}") for name in (*names, "odd.name")}
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", get_executed_plan(df)
    )
