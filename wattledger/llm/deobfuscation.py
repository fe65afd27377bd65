"""Deobfuscate identifiers while tracking character offsets into the source text.

A transducer rewrites the matches of a pattern and records each edit. An output span is mapped back
to the input through those edits; for a chain of transducers, the mappings are applied in reverse.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

# Cyrillic and Greek letters, and some punctuation, each followed by its ASCII look-alike.
HOMOGLYPHS = """
    аa еe кk оo рp сc уy хx ѕs іi јj һh ԁd ԛq ԝw АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ЅS ІI ЈJ
    αa ιi κk νv οo ρp υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX ıi ɡg ‐- ‑- ‒- –- −- 。.
"""
# The names of 0 to 9 in English, German, Spanish and French.
DIGIT_NAMES = """
    zero one two three four five six seven eight nine
    null eins zwei drei vier fünf sechs sieben acht neun
    cero uno dos tres cuatro cinco seis siete ocho nueve
    zéro un deux trois quatre cinq six sept huit neuf
"""
# Common top-level domains that are not also everyday words.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info biz io co eu uk de fr es nl ch ru cn jp br ca au pl"
)

DIGITS_BY_NAME = {name: str(i % 10) for i, name in enumerate(DIGIT_NAMES.split())}
DIGIT_NAME_PATTERN = (
    "(?:" + "|".join(sorted(DIGITS_BY_NAME, key=len, reverse=True)) + ")"
)


def _build_ascii_folding_table() -> dict[int, str]:
    """Map full-width, styled and non-Latin variants to their single-character ASCII equivalents."""
    table = {ord(homoglyph): ascii_char for homoglyph, ascii_char in HOMOGLYPHS.split()}
    for codepoint in chain(
        [0xA0], range(0x100, 0x3001), range(0xFE50, 0xFF5F), range(0x1D400, 0x1D800)
    ):
        normalised = str(
            unicodedata.digit(
                chr(codepoint), unicodedata.normalize("NFKC", chr(codepoint))
            )
        )
        if len(normalised) == 1 and normalised.isascii():
            table[codepoint] = normalised
    return table


_ASCII_FOLDING_TABLE = _build_ascii_folding_table()
_INVISIBLE = re.compile(
    r"[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\u20e3\ufe0f\ufeff]+"
)
_LETTERS_AS_DIGITS = re.compile(r"\b(?=[OoIl]*+[0-9])(?=[0-9]*+[OoIl])[0-9OoIl]++\b")
_DIGIT_NAME = re.compile(DIGIT_NAME_PATTERN, re.IGNORECASE)
_SPELLED_NUMBER = re.compile(
    rf"\b{DIGIT_NAME_PATTERN}(?:[ ,-]{{0,2}}{DIGIT_NAME_PATTERN})*\b", re.IGNORECASE
)

_BRACKETED = r" {{0,3}}[\[({{<] ?(?:{}) ?[\])}}>] {{0,3}}"
_DOT = "(?:" + _BRACKETED.format(r"dot|\.") + r"|[ _-]dot[ _-]| \. )"
_DOMAIN_LABEL = r"[a-z0-9-]{1,63}"
_TLD = "(?:" + "|".join(TOP_LEVEL_DOMAINS.split()) + r")\b"
_DOMAIN_LABELS = rf"(?:{_DOMAIN_LABEL}(?:\.|{_DOT})){{0,6}}"
# A bare "at" is an ordinary word, so require an obfuscated domain after it or a username before it.
_AT_SIGNS = [
    r"(?<=\w)(" + _BRACKETED.format("at|@") + r"|_at_| @ ?|@ )(?=\w)",
    rf"(?<=\w)([ -]at[ -])(?={_DOMAIN_LABELS}{_DOMAIN_LABEL}{_DOT}{_DOMAIN_LABELS}{_TLD})",
    rf"(?<![\w.])[a-z]++[0-9._][\w.]*+(?<!\.)( at )(?={_DOMAIN_LABELS}{_DOMAIN_LABEL}\.{_TLD})",
]


class Edit(NamedTuple):
    """A ``replacement`` for the source span from ``start`` to ``end`` (exclusive)."""

    start: int
    end: int
    replacement: str


Transducer = Callable[[str], Iterable[Edit]]


def _replace(pattern: str, replacement: str) -> Transducer:
    compiled = re.compile(pattern, re.IGNORECASE)
    return lambda text: (
        Edit(*match.span(1), replacement) for match in compiled.finditer(text)
    )


def _drop_invisible(text: str) -> Iterator[Edit]:
    return (Edit(*match.span(), "") for match in _INVISIBLE.finditer(text))


def _convert_letters_to_digits(text: str) -> Iterator[Edit]:
    for match in _LETTERS_AS_DIGITS.finditer(text):
        yield Edit(*match.span(), match[0].translate(str.maketrans("OoIl", "0011")))


def _convert_spelled_digits(text: str) -> Iterator[Edit]:
    for match in _SPELLED_NUMBER.finditer(text):
        names = _DIGIT_NAME.findall(match[0])
        yield Edit(
            *match.span(),
            "".join(DIGITS_BY_NAME.get(name.lower(), name) for name in names),
        )


TRANSDUCERS: tuple[Transducer, ...] = (
    _drop_invisible,
    _convert_letters_to_digits,
    _convert_spelled_digits,
    _replace(r"\b(plus ?)(?=[0-9])", "+"),
    *(_replace(pattern, "@") for pattern in _AT_SIGNS),
    _replace(rf"(?<=\w)({_DOT})(?=\w)", "."),
)


class DeobfuscatedText:
    """Deobfuscated ``text`` with an offset mapping back to the source."""

    def __init__(self, source: str) -> None:
        # Homoglyphs are replaced one for one, so offsets are unchanged.
        self.text = (
            source if source.isascii() else source.translate(_ASCII_FOLDING_TABLE)
        )
        self._layers: list[tuple[list[int], list[Edit]]] = []
        for transducer in TRANSDUCERS:
            if edits := list(transducer(self.text)):
                self._apply(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span corresponding to ``text[start:end]``, which must not be empty."""
        for output_offsets, edits in reversed(self._layers):
            start = _find_source_span(start, output_offsets, edits)[0]
            end = _find_source_span(end - 1, output_offsets, edits)[1]
        return start, end

    def _apply(self, edits: list[Edit]) -> None:
        parts = []
        output_offsets = []
        cursor = 0
        length_delta = 0
        for start, end, replacement in edits:
            parts += self.text[cursor:start], replacement
            output_offsets.append(start + length_delta)
            cursor = end
            length_delta = length_delta + len(replacement) - (end - start)
        self.text = "".join([*parts, self.text[cursor:]])
        self._layers.append((output_offsets, edits))


def _find_source_span(
    position: int, output_offsets: list[int], edits: list[Edit]
) -> tuple[int, int]:
    """Map a character position in a transducer's output to the corresponding input span."""
    edit_index = bisect_right(output_offsets, position) - 1
    if edit_index >= 0:
        offset_after_edit = (
            position - output_offsets[edit_index] - len(edits[edit_index].replacement)
        )
        if offset_after_edit < 0:
            return edits[edit_index].start, edits[edit_index].end
        position = edits[edit_index].end + offset_after_edit
    return position, position + 1
