"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card and phone numbers.

The same detectors run on the original and the deobfuscated text, and matches in the latter are
mapped back to offsets in the original. All detectors run in linear time.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.deobfuscation import DIGIT_NAME_PATTERN, DeobfuscatedText
from wattledger.llm.tasks import map_texts

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_DIGIT_PATTERN = re.compile(DIGIT_NAME_PATTERN, re.IGNORECASE)

# Any detectable PII contains one of these: a digit, a plain or obfuscated at sign, a spelled-out
# dot, a domain, a possible homoglyph or invisible character, or two consecutive spelled-out digits.
_PII_PREFILTER_PATTERN = (
    r"[0-9@\x{a0}\x{ad}\x{100}-\x{10ffff}]|[\[({< ]\.|\.[A-Za-z]"
    r"|(?i:[\[({<_] ?at|[\[({< _-]dot[\])}> _-]|"
    + DIGIT_NAME_PATTERN
    + "[ ().,-]*"
    + DIGIT_NAME_PATTERN
    + ")"
)


class Span(NamedTuple):
    """A PII match, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` of each row, with spans sorted by start and kind.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points of the original text, and a
    ``disguised`` flag for obfuscated matches. Spans of different kinds may overlap, as may an
    obfuscated span and its plain part. With ``redact``, ``redacted_text`` holds the text with the
    spans replaced by tags such as ``[EMAIL]``.

    A null or empty text has no spans and is left unchanged. Texts are never truncated. Duplicate
    rows are preserved, ids may be null, empty input yields no rows, and other columns are ignored.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        prefilter_hits = pc.match_substring_regex(
            texts, _PII_PREFILTER_PATTERN
        ).to_pylist()
        spans = [
            find_spans(t.as_py()) if hit else []
            for t, hit in zip(texts, prefilter_hits, strict=True)
        ]
        return (
            [spans, list(map(redacted, texts.to_pylist(), spans))]
            if redact
            else [spans]
        )

    output_schema = (
        "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    if not redact:
        return map_texts(docs.select("doc_id", "text"), scan_batch, output_schema)
    df = docs.select("doc_id", "text", F.isnotnull("text").alias("has_text"))
    return map_texts(df, scan_batch, f"{output_schema}, redacted_text string").select(
        "doc_id",
        "spans",
        F.when(F.col("has_text"), F.col("redacted_text")).alias("redacted_text"),
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in the original text, plus any found only after deobfuscation."""
    plain_spans = set(_find_identifiers(text))
    deobfuscated = DeobfuscatedText(text)
    deobfuscated_spans = set()
    if deobfuscated.text != text:
        for kind, start, end, _ in _find_identifiers(deobfuscated.text):
            deobfuscated_spans.add(Span(kind, *deobfuscated.source_span(start, end)))
        # A phone-length number with spelled-out digits counts as PII even without a leading plus.
        for match in _CARD_PATTERN.finditer(deobfuscated.text):
            start, end = deobfuscated.source_span(*match.span())
            has_plus = deobfuscated.text.endswith("+", 0, match.start())
            if (
                _is_phone(match[0])
                and not has_plus
                and _SPELLED_DIGIT_PATTERN.search(text, start, end)
            ):
                deobfuscated_spans.add(
                    Span("card" if _is_card(match[0]) else "phone", start, end)
                )
    spans = [
        *plain_spans,
        *(span._replace(disguised=True) for span in deobfuscated_spans - plain_spans),
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def redacted(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag, merging overlaps. ``spans`` must be sorted by start."""
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += text[last_end : span.start], f"[{span.kind.upper()}]"
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that are invalid."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    # Expand outwards from each at sign to avoid retrying the match at every letter of a long word.
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if match[1] and start < match.start():
            yield Span("email", start, match.end())
            min_start = match.end()
        else:
            min_start = match.start() + 1


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    number = match.replace(" ", "").replace("-", "")
    if not 14 <= len(number) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
