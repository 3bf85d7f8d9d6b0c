"""Secret detection and redaction, including credential parts that are only sensitive in context.

A credential has up to three roles: an identifier, a secret and an endpoint. Strong matches are
always reported. A weak match, such as a username or a random-looking string, is reported only if an
interval join finds a nearby match with a complementary role in the same paragraph.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.limits import require_positive_int
from nextshelf.llm.documents import KeyedResults
from nextshelf.llm.text import let, text_digest, text_or_empty
from nextshelf.sources.scratch import materialize

# Maximum distance in characters between two parts of the same credential.
MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class SecretPattern:
    """A detection pattern. Matches that fail the ``must_hold`` regex are dropped, not retried.

    Overlapping matches are linked only if one of the patterns is ``embedded``: a random-looking URL
    path is not a secret for that URL, but a password embedded in the URL is.
    """

    name: str
    role: str | None
    pattern: str
    strong: bool = False
    must_hold: str = ""
    embedded: bool = False


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
BASE64_CHAR = r"[A-Za-z0-9+/_-]"
SCHEME_PATTERN = r"(?:https?|s?ftp|ssh|s3a?|postgres(?:ql)?|mysql|mongodb|redis|amqps?)"

# Spans with the same start offset are listed in this order.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}{VALUE_CHAR}+",
        strong=True,
        must_hold=rf"^[A-Za-z_]+{ASSIGNMENT_PATTERN}{VALUE_CHAR}{{6}}",
    ),
    SecretPattern("access", "identifier", r"AKIA[A-Z0-9]{16,}", strong=True),
    SecretPattern("hex", "secret", r"[0-9a-f]{24,}", strong=True),
    SecretPattern(
        "account",
        "identifier",
        rf"(?i)(?:user(?:_?name|_?id)?|login|(?:client|key|account)_?id){ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
    ),
    SecretPattern(
        "passphrase",
        "secret",
        rf"""(?i)(?:pwd|pass(?:phrase)?|(?:access|secret|private)_?key){ASSIGNMENT_PATTERN}[^\s"',;]{{6,}}""",
    ),
    SecretPattern(
        "opaque",
        "secret",
        rf"{BASE64_CHAR}{{20,}}={{0,2}}",
        must_hold=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        rf"""(?i){SCHEME_PATTERN}://[^\s"'<>,;]+"""
        rf"|(?:host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}[\w.:/-]{{3,}}",
    ),
    SecretPattern(
        "login", "secret", r"""(?<=://)[^\s/?#:@"']*+:[^\s/?#"']+(?=@)""", embedded=True
    ),
)

# A blank line ends the scope within which matches can be linked.
SCOPE_END = SecretPattern("scope end", None, r"\n[\x20\t\r]*\n")
SCAN_PATTERNS = (*SECRET_PATTERNS, SCOPE_END)


def scan_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a ``secrets`` column of spans, sorted by ``start`` and then in ``SECRET_PATTERNS`` order.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and flags for
    whether it is ``strong`` and whether it is ``linked`` to a complementary match within ``reach``
    characters. Exactly one match in a linked pair is a secret. Matches of the same kind are leftmost
    and non-overlapping. A weak match that overlaps a strong match with the same role is redundant
    and is dropped.

    The result depends only on the full text, so null ids and duplicate rows need no special
    handling, and linking runs once per distinct text. Null and empty texts have no spans. An
    existing ``secrets`` column is overwritten, and empty input produces empty output.
    """
    matches = materialize(_locate_matches(docs))
    flagged = _add_proximity_flags(matches, require_positive_int(reach, "reach"))
    reported = flagged.filter(F.col("strong") | (F.col("linked") & ~F.col("covered")))

    def format_span(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "end", "strong", "linked")
        )
        return F.struct(_pattern_attribute(span.kind, "name").alias("kind"), *fields)

    spans = F.sort_array(
        F.collect_list(F.struct("start", "kind", "end", "strong", "linked"))
    )
    spans_by_digest = reported.groupBy("digest").agg(
        F.transform(spans, format_span).alias("spans")
    )
    return KeyedResults(spans_by_digest).attach(docs, text_digest(), "secrets")


def redact_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Run ``scan_secrets`` and add ``redacted_text``, in which each span or group of overlapping
    spans is replaced with a ``<kind>`` placeholder. Null text stays null."""
    text, spans = F.col("text"), F.col("secrets")

    def redact_spans(characters: Column, ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            # Ends are sorted separately, so span i starts a new group if the first i ends are
            # all at or before its start.
            prev_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            prefix = F.array_join(
                F.slice(characters, prev_end + 1, span.start - prev_end), ""
            )
            return F.when(
                span.start >= prev_end,
                F.concat(prefix, F.lit("<"), span.kind, F.lit(">")),
            )

        suffix = F.substr(text, F.element_at(ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    # Slice a character array, since substring would rescan the text from the start for every span.
    redacted = let(
        F.split(text, ""),
        lambda characters: let(
            F.sort_array(spans.end), lambda ends: redact_spans(characters, ends)
        ),
    )
    redacted = F.when(F.size(spans) > 0, redacted).otherwise(text)
    return scan_secrets(docs, reach).withColumn("redacted_text", redacted)


def _pattern_attribute(pattern_index: Column, name: str) -> Column:
    return F.array(*(F.lit(getattr(pattern, name)) for pattern in SCAN_PATTERNS))[
        pattern_index
    ]


def _find_matches(text: Column, rule: SecretPattern) -> Column:
    """Return each match's ``length`` and ``step``, its end offset from the previous match's end."""

    def build_structs(matches: Column, gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda match, i: F.struct(
                F.lit(SCAN_PATTERNS.index(rule)).alias("kind"),
                i.alias("ordinal"),
                F.length(match).alias("length"),
                (F.length(gaps[i]) + F.length(match)).alias("step"),
                match.rlike(rule.must_hold).alias("holds"),
            ),
        )

    def build_structs_or_empty(matches: Column) -> Column:
        structs = let(
            F.split(text, rule.pattern), lambda gaps: build_structs(matches, gaps)
        )
        return F.when(F.size(matches) > 0, structs).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_structs_or_empty
    )


def _locate_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match in each distinct text, with its ``scope``, ``start`` and ``end``."""
    text = F.col("text")
    match_array = let(
        F.concat(*(_find_matches(text, pattern) for pattern in SECRET_PATTERNS)),
        lambda hits: F.when(
            F.size(hits) > 0, F.concat(hits, _find_matches(text, SCOPE_END))
        ),
    )
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
    matches = (
        texts.select("digest", F.inline(match_array)).distinct().repartition("digest")
    )
    kind_window = Window.partitionBy("digest", "kind").orderBy("ordinal")
    text_window = Window.partitionBy("digest").orderBy("start")
    return (
        matches.withColumn("end", F.sum("step").over(kind_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumns(
            {
                name: _pattern_attribute(F.col("kind"), name)
                for name in ("role", "strong")
            }
        )
        .withColumn("scope", F.count_if(F.isnull("role")).over(text_window))
        .filter(F.col("holds") & F.isnotnull("role"))
        .select("digest", "scope", "kind", "role", "strong", "start", "end")
    )


def _add_proximity_flags(matches: DataFrame, max_distance: int) -> DataFrame:
    """Add ``linked`` and ``covered`` flags using a self-join on bins of ``max_distance`` characters.

    Each match is compared with a bounded number of others, and always with itself.
    """

    def explode_bins(margin: int, alias: str) -> DataFrame:
        first = F.floor(F.col("start") / max_distance)
        last = F.floor(F.col("end") / max_distance)
        bins = F.explode(F.sequence(first - margin, last + margin))
        return matches.select(
            "digest", "scope", bins.alias("cell"), F.struct("*").alias(alias)
        )

    left, right = F.col("part"), F.col("other")
    gap = F.greatest(left.start - right.end, right.start - left.end)
    is_complementary = (left.role == "secret") != (right.role == "secret")
    may_overlap = _pattern_attribute(left.kind, "embedded") | _pattern_attribute(
        right.kind, "embedded"
    )
    is_near = (gap <= max_distance) & ((gap >= 0) | may_overlap)
    pairs = explode_bins(1, "part").join(
        explode_bins(0, "other"), ["digest", "scope", "cell"]
    )
    flagged = pairs.groupBy("part").agg(
        F.bool_or(is_complementary & is_near).alias("linked"),
        F.bool_or(right.strong & (right.role == left.role) & (gap < 0)).alias(
            "covered"
        ),
    )
    return flagged.select("part.*", "linked", "covered")
