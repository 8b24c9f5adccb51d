"""Tests for PII detection and masking. All addresses and numbers in this file are synthetic or published examples."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakekit.llm import jobs
from lakekit.llm.pii import CORE_KINDS, find_pii, find_spans, mask_pii, mask_spans
from tests.llm.odd_rows import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._-+ ()10é٣\n🙂",
    "@b.c",
    "255",
    "256",
    ".1",
    "1.2.3",
    "4111",
    "4111111111111111",
    "+1 555",
    "order ",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, matched_text: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        return {
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_core_spans_match_reference_patterns_in_any_context(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in CORE_KINDS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "🙂 kim@example.org, 192.0.2.7 or +1 (202) 555-0143",
            "🙂 <EMAIL>, <IP> or <PHONE>",
        ),
        (
            "4111 1111 1111 1111 but not 4111 1111 1111 1112",
            "<CARD> but not 4111 1111 1111 1112",
        ),
        ("4111 1111 1111 1111 12 2030 123", "<CARD_AMONG_DIGITS> 12 2030 123"),
        (
            "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432",
            "<IBAN>, GB83WEST12345698765432",
        ),
        ("BE68 5390 0754 7034 BANK", "<IBAN> BANK"),
        ("Call (202) 555-0143.", "Call <LOCAL_PHONE>."),
        ("Part (202) 555-0143.", "Part (202) 555-0143."),
        ("Call about order 2025550143", "Call about order 2025550143"),
        ("SSN 078-05-1120, SSN 000-05-1120", "SSN <SSN>, SSN 000-05-1120"),
        ("2001:db8::7 at 2024:10:01", "<IPV6> at 2024:10:01"),
        ("192.0.2.7@example.org!", "<EMAIL>!"),
    ],
)
def test_masking_depends_on_validation_and_context(text, expected):
    assert mask_spans(text, find_spans(text)) == expected


def test_context_adjusts_confidence_score():
    scores = [
        find_spans(f"{word} 192.0.2.7")[0].score
        for word in ("version", "see", "server")
    ]
    assert scores == [0.5, 0.7, 1.0]


@pytest.mark.parametrize(
    "unit", ["a", "7", "0.", "1 ", "+1", "@a", "a@", "(", "AB12 ", "2001:"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(f"+1{unit * 200_000}.1.1.1@x")
    assert time.process_time() - start_time < 10


def test_preserves_edge_case_rows_and_fully_scans_long_text(frame):
    input_df = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS, (8, f"{LONG_TEXT} a@b.cd"))
    )
    assert find_pii(input_df).columns == mask_pii(input_df).columns == input_df.columns
    assert_rows_equal(
        find_pii(input_df).selectExpr("doc_id", "explode(pii.start)"),
        [(8, len(LONG_TEXT) + 1)],
    )
    assert_rows_equal(
        mask_pii(input_df).select("doc_id", "text"),
        [*EDGE_CASE_DOCUMENTS, (8, f"{LONG_TEXT} <EMAIL>")],
    )
    assert find_pii(frame(DOCUMENTS_SCHEMA)).collect() == []


def test_corpus_audit_matches_reference_patterns(spark, data_dir, corpus):
    def summarize_spans(spans: list[tuple]) -> tuple:
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return *(sum(span[0] == kind for span in spans) for kind in CORE_KINDS), digest

    audit_df = jobs.audit_personal_data(spark, data_dir)
    assert_rows_equal(
        audit_df.drop("spans"),
        [
            (doc_id, *summarize_spans(reference_pii_spans(text)))
            for doc_id, text in corpus.items()
        ],
    )
    assert "Exchange" not in get_query_plan(audit_df)
