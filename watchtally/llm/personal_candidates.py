"""Candidate span detection and feature extraction for classifying personal data (PII)."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from watchtally.llm.boosting import NUM_BINS


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# Each pattern consumes a whole run of characters even if it is invalid, keeping the scan linear.
EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
RULE_BASED_KINDS = ("email", "ip", "card", "phone")

AT = r"(?: ?[\[(]at[\])] ?| ?@ ?)"
DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
# Maps each kind to a prefilter regex and a deliberately permissive candidate regex.
CANDIDATE_PATTERNS = {
    "likely_email": (
        r"@|at[\])]",
        rf"(?<![\w.%+-])[\w.%+-]++{AT}[\w-]++(?:{DOT}[\w-]++)+",
    ),
    "likely_ip": (
        r":[0-9a-f]{0,4}:",
        r"(?<![\w:])[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])",
    ),
    "likely_card": (
        r"[0-9]{4}",
        r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{3,6}){2,4}(?![0-9])",
    ),
    "likely_phone": (
        r"[0-9]{2}",
        r"(?<![\w+])\+?(?:\([0-9]{2,4}\)|[0-9]{1,4})(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
    ),
    "national_id": (
        r"[0-9]{4}",
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
    ),
    "iban": (
        r"[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
}
KINDS = (*RULE_BASED_KINDS, *CANDIDATE_PATTERNS)
# Every span lies within a single line and contains at least one of these characters.
PREFILTER_PATTERN = re.compile(r"[0-9@:\])]")

# Keywords that indicate the type of a nearby value, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write kontakt courriel correo",
    "ip": "ip host client login address adresse dirección",
    "card": "card visa mastercard amex credit karte carte tarjeta",
    "phone": "phone tel call mobile fax telefon téléphone teléfono",
    "national_id": "ssn social security taxpayer",
    "iban": "iban account bank konto compte cuenta",
    "impersonal": "order invoice tracking serial isbn sku version build total bestellung pedido",
}
KEYWORD_TO_TOPIC = {
    word: topic for topic, words in CONTEXT_KEYWORDS.items() for word in words.split()
}
CONTEXT_CHARS = 40


def prefilter_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that could contain a match."""
    end = 0
    while match := PREFILTER_PATTERN.search(text, end):
        end = text.find("\n", match.start()) % (len(text) + 1)
        yield text.rfind("\n", 0, match.start()) + 1, end


def find_rule_based_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield well-formed email, IP, card and phone spans, leftmost and non-overlapping per kind."""
    if text.find("@", start, end) >= 0:
        yield from (
            Span("email", *m.span())
            for m in EMAIL_PATTERN.finditer(text, start, end)
            if m[1]
        )
    for match in IP_PATTERN.finditer(text, start, end):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in CARD_PATTERN.finditer(text, start, end):
        if (
            14 <= len(digits := extract_digits(match[0])) <= 19
            and luhn_remainder(digits) == 0
        ):
            yield Span("card", *match.span())
    for match in PHONE_PATTERN.finditer(text, start, end):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the spans matched by each candidate pattern. Spans may overlap, even within a kind."""
    for kind, (prefilter, pattern) in CANDIDATE_PATTERNS.items():
        if re.compile(prefilter).search(text, start, end):
            search = re.compile(pattern).search
            position = start
            while match := search(text, position, end):
                yield Span(kind, *match.span())
                position = max(match.start() + 1, match.end() - CONTEXT_CHARS)


def extract_features(text: str, span: Span) -> list[int]:
    """Return features for a span's format, adjacent characters and distance to context keywords."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    digits = extract_digits(value)
    group_lengths = [len(g) for g in re.findall(r"\w+", value)] or [0]
    format_features = [
        KINDS.index(span.kind),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 10),
        sum(map(str.isalpha, value)),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        luhn_remainder(digits) == 0,
        span.kind == "iban" and iban_remainder(value) == 1,
        *map(value.count, " -./:(+@"),
    ]
    char_classes = map(
        _character_class, (before[-2:-1], before[-1:], after[:1], after[1:2])
    )
    words_before, words_after = (
        re.findall(r"\w+", context.lower()) for context in (before, after)
    )
    distances = [
        *_keyword_distances(words_before[::-1]),
        *_keyword_distances(words_after),
    ]
    return [
        min(int(x), NUM_BINS - 1) for x in (*format_features, *char_classes, *distances)
    ]


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _character_class(character: str) -> int:
    checks = (
        not character.strip(),
        character in ".,;!?",
        character.isdigit(),
        character.isalpha(),
    )
    return (*checks, True).index(True)


def _keyword_distances(words: list[str]) -> list[int]:
    topics = [KEYWORD_TO_TOPIC.get(word) for word in words]
    return [
        topics.index(topic) if topic in topics else NUM_BINS
        for topic in CONTEXT_KEYWORDS
    ]
