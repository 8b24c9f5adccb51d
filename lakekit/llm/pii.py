"""PII detection and masking. Regexes find candidate spans, validators check them, and context words adjust the score.

Emails, IPv4 addresses, card numbers and international phone numbers meet the default threshold in any context.
Ambiguous formats, which could also be order numbers, require a nearby context word such as "phone".
All patterns run in linear time on any input.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from lakekit.functions.columns import column
from lakekit.llm.texts import apply_row_udf, whole_text, with_derived_columns

SCORE_THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build example invoice isbn order release serial sku tracking version".split()
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_PII_PREFILTER = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A PII match covering the code point offsets [`start`, `end`)."""

    kind: str
    start: int
    end: int
    score: float


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_iban(text: str) -> bool:
    return 15 <= len(compact := text.replace(" ", "")) <= 34 and passes_mod_97(compact)


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_ipv4(text: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in text.split(".")
    )


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text).packed[0] != 0
    except ValueError:
        return False


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return area not in (0, 666) and area < 900 and group > 0 and serial > 0


def _make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backwards, since a regex that starts with the local part rescans long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        search_start = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield start, domain.end()


_find_iban_candidates = _make_regex_finder(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield a candidate ending at each group boundary, since an uppercase word may follow a space-separated IBAN."""
    for start, end in _find_iban_candidates(text):
        yield from (
            (start, stop)
            for stop in range(start, end + 1)
            if stop == end or text[stop] == " "
        )


@dataclass(frozen=True)
class Recognizer:
    """Detects one PII type. A validated span gets the base `score`, boosted if a context word in `cues` is nearby."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    cues: str

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                words = set(_WORD.findall(context.lower()))
                adjustment = CONTEXT_BOOST * bool(
                    words & set(self.cues.split())
                ) - NEGATIVE_CONTEXT_PENALTY * bool(words & _NEGATIVE_CONTEXT_WORDS)
                yield Span(
                    self.kind, start, end, round(min(1.0, self.score + adjustment), 2)
                )


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_IP_CONTEXT_WORDS = "address client host ip ipv login server"

CORE_RECOGNIZERS = (
    Recognizer(
        "email", _find_emails, bool, 0.9, "contact correo courriel email mail write"
    ),
    Recognizer(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.7,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
)
# Spans from these recognizers are dropped if another span contains them.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        _find_ibans,
        _is_iban,
        0.85,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "card_among_digits",
        _make_regex_finder(
            r"[0-9](?<!\w.)[0-9]{3}(?:[0-9]{10,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)"
        ),
        _is_card,
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        _make_regex_finder(
            r"[23fF](?<![\w:].)[0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "local_phone",
        _make_regex_finder(r"[(0-9](?<![\w+].)[0-9](?:\)?[ .-]?[0-9])++"),
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)
CORE_KINDS = tuple(recognizer.kind for recognizer in CORE_RECOGNIZERS)


def find_spans(text: str, threshold: float = SCORE_THRESHOLD) -> list[Span]:
    """Return the spans scoring at least `threshold`, sorted by start offset and then by recognizer order."""
    if not _PII_PREFILTER.search(text):
        return []
    recognizers = CORE_RECOGNIZERS + EXTRA_RECOGNIZERS
    spans = [
        span
        for recognizer in recognizers
        for span in recognizer.spans(text)
        if span.score >= threshold
    ]
    contained_spans, max_end = set(), 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end <= max_end and span.kind not in CORE_KINDS:
            contained_spans.add(span)
        max_end = max(max_end, span.end)
    return sorted(
        (span for span in spans if span not in contained_spans),
        key=lambda span: span.start,
    )


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a `<KIND>` placeholder. Overlapping spans are merged and use the first span's kind."""
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [text[max_end : span.start], f"<{span.kind.upper()}>"]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])


def find_pii(
    documents: DataFrame, text: str = "text", threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add a `pii` column of (kind, start, end, score) spans, with code point offsets. Requires no shuffle.

    The full text is scanned. Within a core kind, matches are leftmost and non-overlapping, and a match that fails
    validation is discarded entirely. Null and empty texts have no spans. All rows are preserved, including
    duplicates, and an existing `pii` column is overwritten.
    """
    span_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    spans = apply_row_udf(
        lambda content: find_spans(content, threshold),
        span_type,
        whole_text(column(text)),
    )
    return with_derived_columns(documents, spans, lambda spans_col: {"pii": spans_col})


def mask_pii(
    documents: DataFrame, text: str = "text", threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Replace `find_pii` matches with placeholders such as `<EMAIL>`. Nulls and texts without PII are unchanged."""

    def mask_or_none(content: str) -> str | None:
        return (
            mask_spans(content, spans)
            if (spans := find_spans(content, threshold))
            else None
        )

    masked_text = apply_row_udf(mask_or_none, "string", whole_text(column(text)))
    return with_derived_columns(
        documents, masked_text, lambda masked: {text: coalesce(masked, column(text))}
    )
