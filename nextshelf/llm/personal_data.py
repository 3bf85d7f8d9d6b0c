"""Detect and redact personal data (PII) using boosted trees over candidate spans.

High-recall patterns generate overlapping candidates. Boosted trees score each from its format and
context, the scores are calibrated to probabilities, and per-kind thresholds select what to redact.
Validated spans in a standard format, such as a card number with a correct check digit, are always
redacted.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nextshelf.kernels.arrays import to_matrix
from nextshelf.llm.documents import with_struct_fields
from nextshelf.llm.kernels.blocks import iter_blocks
from nextshelf.llm.kernels.boosting import Tree, fit_boosted_trees
from nextshelf.llm.kernels.calibration import (
    platt_scaling,
    sigmoid,
    threshold_for_precision,
)
from nextshelf.llm.kernels.candidate_spans import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    extract_features,
    propose,
)
from nextshelf.llm.text import text_or_empty

# Candidates from about one in N texts are held out for calibration.
CALIBRATION_STRIDE = 4
SPANS_PER_BATCH = 10_000

EXAMPLE_TYPE = pa.struct(
    {"kind": pa.string(), "features": pa.list_(pa.float64()), "label": pa.bool_()}
)
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "plain": pa.bool_(),
        "probability": pa.float64(),
    }
)
REDACTION_TYPE = pa.struct(
    {"personal_data": pa.list_(SPAN_TYPE), "redacted_text": pa.string()}
)


@dataclass(frozen=True)
class SpanSettings:
    """Training settings. ``max_examples`` caps the number of labelled candidates sampled. Each
    kind's threshold is the lowest probability that achieves ``precision``, with a floor of 0.5.
    """

    max_examples: int = 12_000
    rounds: int = 40
    depth: int = 6
    learning_rate: float = 0.4
    precision: float = 0.98


@dataclass(frozen=True)
class SpanModel:
    trees: list[Tree]
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: dict[str, float] | None = None

    def margins(self, features: np.ndarray) -> np.ndarray:
        return (
            self.slope * sum(tree.predict(features) for tree in self.trees)
            + self.intercept
        )


def train_span_model(
    labelled: DataFrame, settings: SpanSettings = SpanSettings()
) -> SpanModel:
    """Train on ``text`` and ``spans``, which lists all of its PII as ``kind``, ``start``, ``end``.

    Spark generates and featurises the candidates, then samples those with the lowest hashes. Null
    span lists count as empty and null entries are ignored. Raises ``ValueError`` if the training or
    calibration split is empty.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(EXAMPLE_TYPE)))
    def extract_examples(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_build_examples, texts.to_pylist(), spans.to_pylist()),
            pa.list_(EXAMPLE_TYPE),
        )

    candidates = labelled.select(
        F.xxhash64("text").alias("hash"), F.inline(extract_examples("text", "spans"))
    )
    sample = candidates.orderBy(F.xxhash64(*candidates.columns)).limit(
        settings.max_examples
    )
    sample = sample.withColumn(
        "kept_back", F.pmod("hash", CALIBRATION_STRIDE) == 0
    ).toArrow()
    train_set, calibration_set = (
        sample.filter(pc.field("kept_back") == held_out) for held_out in (False, True)
    )
    if not len(train_set) or not len(calibration_set):
        raise ValueError(
            "the labelled texts hold too few candidate spans to learn from"
        )

    features = to_matrix(train_set["features"])
    labels = train_set["label"].to_numpy()
    model = SpanModel(
        fit_boosted_trees(
            features, labels, settings.rounds, settings.depth, settings.learning_rate
        )
    )
    return _calibrate(model, calibration_set, settings.precision)


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``personal_data`` (detected spans, sorted by kind and then start) and ``redacted_text``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the model's
    ``probability``, and a ``plain`` flag for validated standard formats. Only plain spans may
    overlap. Other conflicts are resolved by highest probability, then earliest start, then longest.

    Each row is scanned independently and in full, so ids and duplicates have no effect. Null and
    empty texts have no spans and are unchanged. Existing columns with these names are overwritten.
    Empty input gives empty output.
    """

    @F.arrow_udf(from_arrow_type(REDACTION_TYPE))
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_redact_block(block, model) for block in iter_blocks(batches))

    redacted = with_struct_fields(docs, redact(text_or_empty()))
    return redacted.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def _build_examples(text: str | None, spans: list[dict] | None) -> list[tuple]:
    ground_truth = {
        Span(span["kind"], span["start"], span["end"]) for span in spans or () if span
    }
    return [
        (
            span.kind,
            list(map(float, extract_features(text, span))),
            span in ground_truth,
        )
        for span in propose(text or "")
    ]


def _calibrate(
    model: SpanModel, calibration_set: pa.Table, precision: float
) -> SpanModel:
    features = to_matrix(calibration_set["features"])
    labels = calibration_set["label"].to_numpy()
    model = SpanModel(model.trees, *platt_scaling(model.margins(features), labels))
    scores = sigmoid(model.margins(features))
    kinds = calibration_set["kind"].to_numpy()
    thresholds = {
        kind: max(
            0.5,
            threshold_for_precision(
                scores[kinds == kind], labels[kinds == kind], precision
            ),
        )
        for kind in PII_KINDS
    }
    return replace(model, thresholds=thresholds)


def _redact_block(block: pa.Array, model: SpanModel) -> pa.Array:
    """Redact a block. Texts without PII get a null ``redacted_text`` to avoid sending them back."""
    row_indices = np.flatnonzero(pc.match_substring_regex(block, PREFILTER_PATTERN))
    texts = block.take(row_indices).to_pylist()
    candidates_by_text = list(map(propose, texts))
    features = (
        extract_features(text, span)
        for text, spans in zip(texts, candidates_by_text)
        for span in spans
    )
    batches = map(np.array, batched(features, SPANS_PER_BATCH))
    scores = chain.from_iterable(
        sigmoid(model.margins(batch)).tolist() for batch in batches
    )
    results = [([], None)] * len(block)
    for row_index, text, candidates in zip(row_indices, texts, candidates_by_text):
        scored_spans = [
            (*span, is_plain, next(scores)) for span, is_plain in candidates.items()
        ]
        if selected := _select_spans(scored_spans, len(text), model.thresholds):
            results[row_index] = selected, _mask_spans(text, selected)
    return pa.array(results, REDACTION_TYPE)


def _select_spans(
    scored_spans: list[tuple], n_chars: int, thresholds: dict[str, float]
) -> list[tuple]:
    def priority_key(candidate: tuple) -> tuple:
        _, start, end, is_plain, probability = candidate
        return not is_plain, -probability, start, -end

    selected, is_covered = [], np.zeros(n_chars, bool)
    for candidate in sorted(scored_spans, key=priority_key):
        kind, start, end, is_plain, probability = candidate
        if is_plain or (
            probability >= thresholds[kind] and not is_covered[start:end].any()
        ):
            selected.append((PII_KINDS.index(kind), candidate))
            is_covered[start:end] = True
    return [candidate for _, candidate in sorted(selected)]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    """Replace each span, or group of overlapping spans, in ``text`` with ``<kind>``."""
    parts, cursor = [], 0
    for start, end, kind in sorted(
        (start, end, kind) for kind, start, end, *_ in spans
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
