"""Find candidate PII spans in a text and extract the features used to classify them."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Strict patterns. A match that passes validation for its kind is PII regardless of context.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
EMAIL_AT_START_OF_RUN = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL.pattern}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose patterns, which only generate candidates. NUMBER matches digit groups without spaces.
NUMBER = re.compile(r"\+?\(?[0-9]+(?:[().\-/]{1,2}[0-9]+)*+(?:\)(?= [0-9]))?")
MAX_NUMBERS_PER_SPAN = 6
IP_V6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at | @ )"
    r"[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)\w++)++",
    re.IGNORECASE,
)

# Only texts that match this prefilter can match any of the patterns above.
PREFILTER_PATTERN = r"(?i)[0-9@]|:[a-f]*:|[\[(]at[\])]| at \S+(\.\S| ?[\[( ]dot)"

# Context keywords for each PII kind in English, German, French and Spanish, followed by keywords
# that suggest a false positive.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write courriel correo kontakt".split(),
    "ip": "ip address host client login adresse dirección".split(),
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon handy téléphone teléfono móvil".split(),
}
NEGATIVE_KEYWORDS = (
    "order invoice isbn serial tracking ticket ref version build release section total price date "
    "time rechnung bestellung facture commande factura pedido"
).split()
CONTEXT_CHARS = 32


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def propose(text: str) -> dict[Span, bool]:
    """Map each candidate span to whether it is a validated strict match. Spans may overlap."""
    candidates = dict.fromkeys(_find_number_spans(text), False)
    for kind, pattern in (("email", OBFUSCATED_EMAIL), ("ip", IP_V6)):
        candidates |= {
            Span(kind, *match.span()): False for match in pattern.finditer(text)
        }
    strict_matches = (
        _find_emails(text),
        IP.finditer(text),
        CARD.finditer(text),
        PHONE.finditer(text),
    )
    for kind, matches in zip(PII_KINDS, strict_matches):
        candidates |= {
            Span(kind, *m.span()): True
            for m in matches
            if _passes_validation(kind, m[0])
        }
    return candidates


def extract_features(text: str, span: Span) -> list[float]:
    """Return features for the span's format, adjacent characters and preceding keywords."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + CONTEXT_CHARS]
    digit_groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(digit_groups)
    lengths = list(map(len, digit_groups))
    words_before = set(re.findall(r"\w+", before))
    return [
        *(span.kind == kind for kind in PII_KINDS),
        *(len(value), len(digits), len(digit_groups)),
        *(lengths[0], lengths[-1], min(lengths), max(lengths)),
        *(
            value.count(sep)
            for sep in (" ", ".", "-", "/", ":", "::", "+", "(", "[", "@", "dot")
        ),
        int(digits[:1] or -1),
        passes_luhn(digits),
        before[-1:].isalnum() or before[-1:] in tuple("-#/$"),
        after[:1].isalnum(),
        len(re.search(r"[0-9+()./-]* ?$", before)[0].strip(" .")),
        len(re.match(r" ?[0-9]*", after)[0].strip()),
        not words_before.isdisjoint(CONTEXT_KEYWORDS[span.kind]),
        not words_before.isdisjoint(NEGATIVE_KEYWORDS),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _passes_validation(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield ``EMAIL`` matches, avoiding the quadratic cost of retrying inside a failed match."""
    position = 0 if "@" in text else len(text)
    while match := EMAIL.match(text, position) or EMAIL_AT_START_OF_RUN.search(
        text, position
    ):
        yield match
        position = match.end()


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield spans of single-space-separated numbers with the digit count of a phone or card."""
    window: list[re.Match] = []
    for number in NUMBER.finditer(text):
        is_adjacent = window and text[window[-1].end() : number.start()] == " "
        window = (
            [*window[1 - MAX_NUMBERS_PER_SPAN :], number] if is_adjacent else [number]
        )
        n_digits = 0
        for first in reversed(window):
            n_digits += sum(map(str.isdigit, first[0]))
            if 7 <= n_digits <= 15:
                yield Span("phone", first.start(), number.end())
            if 13 <= n_digits <= 19:
                yield Span("card", first.start(), number.end())
