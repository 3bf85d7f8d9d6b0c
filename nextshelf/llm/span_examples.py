"""Synthetic labelled lines for training a PII span model when no annotated data is available.

Each value is generated from a template and mixed with random words, keywords and other values.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nextshelf.functions.draws import SEED
from nextshelf.llm.kernels.candidate_spans import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    PII_KINDS,
    passes_luhn,
)

# Template placeholders: # is a digit, % a hexadecimal digit, * a word and ! a Luhn check digit.
# Formats that are PII regardless of context.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "*.*@*.com",
        "* [at] * [dot] org",
        "*(at)*.net",
        "*.* at * dot com",
        "*## @ *.de",
    ),
    "ip": (
        "1##.#.##.1##",
        "##.1##.##.#",
        "2001:%%%:%%%%::%%%%",
        "2%%%:%%%%:%%%:%%%%:%:%%%%:%%%:%%%%",
    ),
    "card": (
        "4##############!",
        "4### #### #### ###!",
        "5###-####-####-###!",
        "37## ###### ####!",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+44 ## #### ####",
        "+49 ### #######",
        "+33 # ## ## ## ##",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ),
}

# Formats that are PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "card": ("4###############", "5### #### #### ####"),
    "phone": ("##########", "###-####", "0### #######", "0###/#######", "6## ### ###"),
}

# Formats that resemble PII but never are: dates, times, amounts, product codes, etc.
HARD_NEGATIVE_FORMATS = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20## 1#:3#:4#",
    "19##-20##",
    "# ### ###",
    "##.###.###",
    "$#######.##",
    "#.########",
    "978-#-####-####-#",
    "########",
    "#############",
    "################",
    "#### #### #### ####",
    "*-#########",
    "3##.###.9##.###",
    "#.##.####.###",
    "19## 19## 20## 20##",
    "## ### # ## #### ##",
    "+#######",
    "%%:%%:%%:%%:%%:%%",
    "* at *.com",
)

LINE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def generate_synthetic_examples(
    spark: SparkSession, n_lines: int = 3_000, seed: int = SEED
) -> DataFrame:
    """Generate rows of ``text`` and labelled ``spans`` as input for ``train_span_model``."""

    @F.arrow_udf(from_arrow_type(LINE_TYPE))
    def generate_lines(line_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                _generate_line(random.Random(f"{seed}:{n}"))
                for n in line_ids.to_pylist()
            ],
            LINE_TYPE,
        )

    return (
        spark.range(n_lines).select(generate_lines("id").alias("line")).select("line.*")
    )


def _generate_line(rng: random.Random) -> tuple[str, list[tuple]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, keyword, template = _sample_value_format(rng)
        text += _fill_template("* " * rng.choice((0, 1, 6, 6)), rng)
        text += keyword and keyword + rng.choice((" ", ": ", " no. ", " is "))
        value = _fill_template(template, rng)
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", ", ", ". ", "\n"))
    return text, spans


def _sample_value_format(rng: random.Random) -> tuple[str | None, str, str]:
    """Sample a PII kind (None for negatives), a preceding keyword (may be empty) and a template."""
    choose = rng.choice
    negative_keyword = choose(("", choose(NEGATIVE_KEYWORDS)))
    match choose(("telling", "telling", "ambiguous", "look-alike", "look-alike")):
        case "telling":
            kind = choose(PII_KINDS)
            return (
                kind,
                choose(("", choose(CONTEXT_KEYWORDS[kind]))),
                choose(UNAMBIGUOUS_FORMATS[kind]),
            )
        case "ambiguous":
            kind = choose(list(AMBIGUOUS_FORMATS))
            label, keyword = choose(
                ((kind, choose(CONTEXT_KEYWORDS[kind])), (None, negative_keyword))
            )
            return label, keyword, choose(AMBIGUOUS_FORMATS[kind])
        case _:
            return None, negative_keyword, choose(HARD_NEGATIVE_FORMATS)


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] == "*":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(string.digits + "abcdef" * (placeholder[0] == "%"))

    value = re.sub("[#%*]", fill_placeholder, template)
    if value.endswith("!"):
        digits = re.sub("[^0-9]", "", value)
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(digits + digit)
        )
    return value
