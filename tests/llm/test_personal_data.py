import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextshelf.llm.kernels.boosting import fit_boosted_trees
from nextshelf.llm.kernels.calibration import (
    platt_scaling,
    sigmoid,
    threshold_for_precision,
)
from nextshelf.llm.kernels.candidate_spans import propose
from nextshelf.llm.personal_data import (
    SpanSettings,
    redact_personal_data,
    train_span_model,
)
from nextshelf.llm.span_examples import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns

# All addresses and numbers in this file are fake test data.
TEST_CARD_NUMBER = "4111111111111111"

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in value if char in "0123456789"]
    luhn_checksum = sum(
        d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


@examples(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._ -+(0😀٣",
                "a@b.c",
                "255.",
                "0256",
                "1.2.",
                "+1 555",
                TEST_CARD_NUMBER,
            ]
        )
    )
)
def test_plain_spans_match_brute_force(fragments):
    text = "".join(fragments)
    matches = (
        (kind, match)
        for kind in REFERENCE_PATTERNS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    expected = {
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    }
    assert {span for span, is_plain in propose(text).items() if is_plain} == expected


def test_high_precision_and_recall_on_unseen_examples(spark, model):
    rows = redact_personal_data(
        generate_synthetic_examples(spark, 1_000, seed=7), model
    ).collect()
    expected = {(row.text, *span) for row in rows for span in row.spans}
    predicted = {(row.text, *span[:3]) for row in rows for span in row.personal_data}
    assert len(predicted & expected) > 0.95 * max(len(expected), len(predicted))


def test_redaction_depends_on_format_and_context(spark, model):
    expected = {
        "😀 ask nobody@mail.example or 192.0.2.1": "😀 ask <email> or <ip>",
        "ask nobody [at] example [dot] org": "ask <email>",
        "please call 2025550123 today": "please call <phone> today",
        "your order 2025550123 is here": "your order 2025550123 is here",
        "on 2021-03-14 12:30:45 we paid 1 250 000": "on 2021-03-14 12:30:45 we paid 1 250 000",
        f"see +1 (202) 555-0123 {TEST_CARD_NUMBER} there": "see <phone> <card> there",
        "from 2001:db8:85a3::7334 again": "from <ip> again",
    }
    redacted_df = redact_personal_data(documents(spark, enumerate(expected)), model)
    assert dict(redacted_df.select("text", "redacted_text").collect()) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    non_pii_texts = [*EDGE_CASE_TEXTS, "a" * 300_000 + "@", "7" * 300_000]
    rows = [
        *enumerate(non_pii_texts),
        (None, TEST_CARD_NUMBER),
        *[(9, f"{'word ' * 50_000}{TEST_CARD_NUMBER}")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "personal_data", "redacted_text"
    )
    redacted_rows = (
        redact_personal_data(docs, model).select("doc_id", "redacted_text").collect()
    )
    assert redacted_rows == [
        (doc_id, text and text.replace(TEST_CARD_NUMBER, "<card>"))
        for doc_id, text in rows
    ]


def test_training_ignores_null_span_labels(spark):
    labelled_df = generate_synthetic_examples(spark, 100)
    fast_settings = SpanSettings(rounds=2)
    with_nulls_df = labelled_df.withColumn(
        "spans", F.concat("spans", F.array(F.lit(None)))
    )
    assert (
        train_span_model(with_nulls_df, fast_settings).slope
        == train_span_model(labelled_df, fast_settings).slope
    )


def test_empty_input_is_accepted_for_redaction_but_not_training(spark, model):
    assert redact_personal_data(documents(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="too few"):
        train_span_model(generate_synthetic_examples(spark, 0))


def test_boosted_trees_learn_feature_interaction_with_calibrated_scores():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6_000, 3))
    labels = rng.random(6_000) < np.where(
        (features[:, 0] > 0.3) ^ (features[:, 1] > -0.3), 0.9, 0.1
    )
    margins = sum(
        tree.predict(features)
        for tree in fit_boosted_trees(features[:3_000], labels[:3_000], 20, 3, 0.4)
    )
    margins, labels = margins[3_000:], labels[3_000:]
    slope, intercept = platt_scaling(margins, labels)
    scores = sigmoid(slope * margins + intercept)
    assert ((scores > 0.5) == labels).mean() > 0.85
    assert scores[scores > 0.5].mean() == pytest.approx(
        labels[scores > 0.5].mean(), abs=0.03
    )
    assert labels[scores >= threshold_for_precision(scores, labels, 0.8)].mean() >= 0.8
