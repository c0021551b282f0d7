"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.identifiers import find_identifiers
from tillroll.llm.sanitising import (
    REDACTION_PLACEHOLDER,
    DisclosureThresholds,
    find_sensitive_terms,
    sanitise_text_column,
    sanitise,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@@...+ -(é🍜01",
    "255",
    "256",
    "0007",
    "x.y",
    "1.2.3",
    "4111 1111",
    "-11111111",
    "+1 (555) 010",
]
ROWS = [
    (1, "write to Quillon of Marlowe at 10.1.2.3 today"),
    (2, "QUILLON of Marlowe at 10.1.2.3"),
    (3, "Quillon is away"),
    (4, "Todd at 10.2.3.1"),
    *(
        (doc_id, f"write to the market today at 10 1 2 3 of {doc_id}")
        for doc_id in range(10, 106)
    ),
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(char) for char in candidate if char.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def terms(spark):
    return find_sensitive_terms(
        documents(spark, ROWS), thresholds=DisclosureThresholds(0.8, 0.8)
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=2_000)
def test_find_identifiers_matches_reference_patterns(text):
    assert [identifier[:3] for identifier in find_identifiers(text)] == reference_spans(
        text
    )


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 500_000} {'1' * 500_000}.1.1.1 {'0' * 9_000}1.2.3.4 a@b.c+d@e.f"
    assert [identifier.value for identifier in find_identifiers(text)] == [
        "1.2.3.4",
        "a@b.c",
        "+d@e.f",
    ]


def test_disclosure_is_mutual_information_over_information_content(terms):
    assert collect_sorted(terms) == [
        ("marlowe", pytest.approx(1.0), "mar*", True),
        (
            "quillon",
            pytest.approx(math.log((2 / 3) / (2 / 100)) / math.log(100 / 2)),
            REDACTION_PLACEHOLDER,
            True,
        ),
        ("todd", pytest.approx(1.0), "tod*", False),
    ]


@pytest.mark.parametrize("most_broadcast_bytes", [2**20, 0])
def test_redaction_is_identical_with_and_without_broadcast(
    spark, terms, most_broadcast_bytes
):
    redactions = {
        ROWS[0][1]: "write to [REMOVED] of mar* at [IP] today",
        "🍜 quillon is away": "🍜 [REMOVED] is away",
        "Todd at 10.2.3.1": "tod* at [IP]",
        "Todd is away": "Todd is away",
        "quillon@post.example, 4111-1111-1111-1111, 4111-1111-1111-1112": "[EMAIL], [CARD], 4111-1111-1111-1112",
        "call +1.22.133.244 55 now": "call [PHONE] now",
    }
    rows = [*EDGE_CASE_ROWS, *enumerate(redactions)]
    sanitised_df = sanitise(
        with_conflicting_columns(documents(spark, rows)),
        terms,
        most_broadcast_bytes=most_broadcast_bytes,
    )
    results = sanitised_df.select(
        "doc_id", "text", "sanitised", "_findings", "_row", "spans"
    ).collect()
    expected = [
        (doc_id, text, redactions.get(text, text), "mine", "mine")
        for doc_id, text in rows
    ]
    assert collect_sorted(row[:5] for row in results) == collect_sorted(expected)
    spans = {row.text: [span[:3] for span in row.spans] for row in results}
    assert spans["🍜 quillon is away"] == [("term", 2, 9)] and spans[None] == []
    assert spans["call +1.22.133.244 55 now"] == [("phone", 5, 21), ("ip", 6, 18)]


def test_disclosure_ignores_duplicate_texts_and_entities_present_in_every_document(
    spark,
):
    rows_with_duplicates = [
        *EDGE_CASE_ROWS,
        *((doc_id, ROWS[0][1]) for doc_id in range(150)),
    ]
    terms_df = find_sensitive_terms(
        with_conflicting_columns(documents(spark, rows_with_duplicates))
    )
    assert {row.anywhere for row in terms_df.collect()} == {False}
    assert find_sensitive_terms(documents(spark, ROWS[:2])).isEmpty()


def test_detects_sensitive_terms_at_any_distance_from_identifier(spark):
    filler = "write to the market today " * 40
    pii_rows = [
        (5, f"Ysolde {filler} 10.9.9.1 10.9.9.2"),
        (6, f"Brannoch {filler} 10.9.9.3"),
        (7, "Brannoch at 10.9.9.3"),
    ]
    docs_df = documents(spark, [*pii_rows, *ROWS[4:]])
    terms_df = find_sensitive_terms(docs_df)
    assert collect_sorted(terms_df) == [
        ("brannoch", pytest.approx(1.0), REDACTION_PLACEHOLDER, True),
        ("ysolde", pytest.approx(1.0), REDACTION_PLACEHOLDER, False),
    ]
    assert (
        sanitise(docs_df, terms_df).filter("doc_id = 5").first().sanitised
        == f"{REDACTION_PLACEHOLDER} {filler} [IP] [IP]"
    )


def test_sanitise_text_column_preserves_rows_and_columns(spark, terms):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted(sanitise_text_column(input_df, terms)) == collect_sorted(
        input_df
    )


def test_sample_pii_audit_matches_reference_spans(spark, medium_dir):
    audit = {row.doc_id: row for row in jobs.personal_data(spark, medium_dir).collect()}
    for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text"):
        row, spans = audit[doc_id], reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("term")
            )
            == serialised_spans
        )
    assert sum(row.n_email for row in audit.values()) > 0


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert sanitise(empty_df, find_sensitive_terms(empty_df)).collect() == []
