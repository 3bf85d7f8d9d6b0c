import random
import re

from nextshelf.llm.credentials import redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted

# All credentials in this file are fake test data.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_TOKEN = "madeUp0ForTheTest/" * 2

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
STRONG_PATTERNS = {
    "assign": rf"""(?ia)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "(AKIA[A-Z0-9]+)",
    "hex": "([0-9a-f]+)",
}


def strong_spans_by_brute_force(text):
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, min_length) in enumerate(zip(STRONG_PATTERNS, (6, 20, 24)))
        for match in re.finditer(STRONG_PATTERNS[kind], text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_strong_spans_match_brute_force(spark, either_plan):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "paſswd",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "0a" * 6,
        "AKIA",
        FAKE_ACCESS_KEY,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
        *(
            "token=token = abcdefgh",
            "secret=12345",
            "f" * 23,
            "f" * 200_000,
            FAKE_ACCESS_KEY[:-1],
        ),
        "😀 password = 'not-real' " * 5_000,
    ]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)))
    for doc_id, spans in collect_by_id(scanned_df, "secrets").items():
        assert [s[:3] for s in spans if s.strong] == strong_spans_by_brute_force(
            texts[doc_id]
        )
    assert_no_python_or_cross_join(scanned_df)


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        FAKE_TOKEN: [],
        "user=nobody host=db.example": [],
        f"{FAKE_TOKEN} pwd=not!real": [],
        f"https://files.example/{FAKE_TOKEN}": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_TOKEN}": [
            ("access", FAKE_ACCESS_KEY, True),
            ("opaque", FAKE_TOKEN, True),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_TOKEN}": [("access", FAKE_ACCESS_KEY, False)],
        f"{FAKE_TOKEN}{' ' * 200}{FAKE_ACCESS_KEY}": [
            ("opaque", FAKE_TOKEN, True),
            ("access", FAKE_ACCESS_KEY, True),
        ],
        f"{FAKE_TOKEN}{' ' * 201}{FAKE_ACCESS_KEY}": [
            ("access", FAKE_ACCESS_KEY, False)
        ],
        f"login: nobody token={FAKE_TOKEN}": [
            ("account", "login: nobody", True),
            ("assign", f"token={FAKE_TOKEN}", True),
        ],
        "https://db.example:8080/a@b ssh://nobody@db.example http://db.example:80?to=a@b": [],
        "at postgres://nobody:not@real@db.example/shop": [
            ("endpoint", "postgres://nobody:not@real@db.example/shop", True),
            ("login", "nobody:not@real", True),
        ],
        "😀 mysql://db.example pwd=not!real": [
            ("endpoint", "mysql://db.example", True),
            ("passphrase", "pwd=not!real", True),
        ],
    }
    rows = scan_secrets(documents(spark, enumerate(expected))).collect()
    actual = {
        r.text: [(s.kind, r.text[s.start : s.end], s.linked) for s in r.secrets]
        for r in rows
    }
    assert actual == expected


def test_redaction_masks_span_groups_and_preserves_other_text(spark):
    expected = {
        **dict(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)),
        f"😀 {FAKE_ACCESS_KEY}X{'f' * 24} é": "😀 <access><hex> é",
        f"token={FAKE_ACCESS_KEY}.{'f' * 24}.{FAKE_ACCESS_KEY} and {FAKE_ACCESS_KEY}": "<assign> and <access>",
        "see redis://:notreal@db.example\n\nuser=nobody": "see <endpoint>\n\nuser=nobody",
        "😀 password=not-real\n" * 5_000: "😀 <assign>\n" * 5_000,
    }
    redacted_df = redact_secrets(
        with_conflicting_columns(documents(spark, enumerate(expected)), "redacted_text")
    )
    assert dict(redacted_df.select("text", "redacted_text").collect()) == expected
    assert_no_python_or_cross_join(redacted_df)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
        (1, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "secrets", "digest", "_found_key", "spans"
    )
    scanned_df = scan_secrets(docs)
    assert scanned_df.columns == docs.columns
    end_offsets = collect_sorted(scanned_df.select("doc_id", "secrets.end"))
    assert end_offsets == [(None, [20]), (1, []), *[(1, [20])] * 2]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).count() == 0
