"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import sort_rows, collect_rows
from wattledger.llm.corpus import read_corpus_table
from wattledger.llm.deobfuscation import DeobfuscatedText
from wattledger.llm.personal_data import PII_KINDS, find_personal_data, find_spans
from wattledger.llm.queries import personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(AT)mail(DOT)example.museum"),
    ("email", "jane dot doe at example dot org"),
    ("email", "jane.42 at mail.example.com"),
    ("email", "jane_at_example_dot_com"),
    ("email", "jane @ example . com"),
    ("email", "j\u0430ne\uff20ex\u200bample\uff0ec\u043em"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "192[.]0[.]2[.]7"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "4lll 1111 1111 11I1"),
    ("card", "\uff14" + "\U0001d7cf" * 15),
    ("phone", "plus one (202) five five five 0143"),
    ("phone", "Two zero two, five five five, zero one four three"),
    ("phone", "null eins fünf eins zwei drei vier fünf sechs sieben"),
    ("phone", "+\u0661 202 555 O143"),
]
NON_PII_TEXTS = [
    "Look at the dot product of one or two vectors at once.",
    "We met at noon. Read more at example.com, or ask @someone.",
    "Version 1.2.3 came out in 2024, at 10.30; someone phoned nineteen times.",
    "Привет, как дела? 999.1.1.1 and 4111 1111 1111 1112 are no good.",
]


def reference_pii_spans(text: str | None) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, m) for kind in PII_KINDS for m in re.finditer(PATTERNS[kind], text or "")
    )
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


FRAGMENTS = st.sampled_from(
    [
        *"@.. -+(a1😀\u200b",
        "b.c",
        "a@b.c",
        "25",
        "256",
        "000",
        "1.2.3",
        "4111 1111",
        " 11111111",
    ]
    + [" at ", " dot ", "[at]", "one ", "com", "+1 202 555", "\uff11"]
)


@settings(max_examples=1500)
@given(st.lists(FRAGMENTS, max_size=14).map("".join))
def test_plain_spans_match_reference_and_all_spans_are_in_bounds(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


def test_deobfuscated_offsets_map_back_to_source_text():
    source = "\u200b😀 seven eight [dot] x\u200by"
    normalized = DeobfuscatedText(source)
    assert normalized.text == "😀 78.xy"
    source_slices = [
        source[slice(*normalized.source_span(i, i + 1))]
        for i in range(len(normalized.text))
    ]
    assert source_slices == [
        "😀",
        " ",
        "seven eight",
        "seven eight",
        " [dot] ",
        "x",
        "y",
    ]


def test_redacts_obfuscated_pii_and_preserves_non_pii_text(spark):
    redaction_cases = [
        (f"À: {text}; merci", f"À: [{kind.upper()}]; merci")
        for kind, text in OBFUSCATED_PII
    ]
    redaction_cases.append(
        ("😀 a@b.cc, +1 202 555 0143 or 10.0.0.1", "😀 [EMAIL], [PHONE] or [IP]")
    )
    non_pii_docs = [*((-1, text, "a") for text in NON_PII_TEXTS), *EDGE_CASE_DOCUMENTS]
    docs = [
        *((i, text, "a") for i, (text, _) in enumerate(redaction_cases)),
        *non_pii_docs,
    ]
    expected = [
        *enumerate(text for _, text in redaction_cases),
        *(row[:2] for row in non_pii_docs),
    ]
    redacted_df = find_personal_data(create_documents_df(spark, docs), redact=True)
    assert collect_rows(redacted_df, "doc_id", "redacted_text") == sort_rows(expected)


def test_reports_plain_span_nested_in_obfuscated_email():
    assert find_spans("j\u043ehn@example.com") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "@a.b ", "+1 ", "a dot at dot ", "one", "O", " "]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * (200_000 // len(unit)) + "x")
    assert time.process_time() - start_time < 10


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, warehouse):
    data_dir, expected = warehouse("sf0.01"), []
    for doc_id, text in collect_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans = reference_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_rows(personal_data_spans(spark, data_dir)) == expected
