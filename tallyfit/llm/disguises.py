"""Transducers that normalise obfuscated identifiers while tracking source character offsets."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import cache
from operator import attrgetter
from typing import NamedTuple

# Cyrillic, Greek and punctuation homoglyphs, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = {
    "аеіјорсухѕԁһӏ": "aeijopcyxsdhl",
    "АВЕІЈКМНОРСТУХЅ": "ABEIJKMHOPCTYXS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–−。｡": "-----..",
}
# The digits 0 to 9 spelled out in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {"oh": "0"} | {
    word: str(digit)
    for names in _DIGIT_NAMES
    for digit, word in enumerate(names.split())
}
# These are also common words, so they count as digits only next to an unambiguous digit word.
_AMBIGUOUS_DIGIT_WORDS = {"oh", "un"}
_ESCAPES = {
    "%40": "@",
    "&#64;": "@",
    "&#x40;": "@",
    "&commat;": "@",
    "&#46;": ".",
    "&#x2e;": ".",
}
_INVISIBLE_CHARS = "[\u00ad\u200b-\u200f\u2060\ufeff]"

_DIGIT_WORD_PATTERN = "|".join(_WORD_TO_DIGIT)
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_OBFUSCATED_DOT = (
    rf"(?i: ?{_OPEN}(?:dot|point|punkt|punto|\.){_CLOSE} ?|[ _-]dot[ _-]| \. )"
)
_OBFUSCATED_AT = rf"(?i: ?{_OPEN}(?:at|arobase|arroba|@){_CLOSE} ?|_at_| @ )"
_DOMAIN_LABEL = "[A-Za-z0-9_+-]++"
_DOMAIN = re.compile(
    rf"{_DOMAIN_LABEL}(?:(?:\.|{_OBFUSCATED_DOT}){_DOMAIN_LABEL})++(?!@|{_OBFUSCATED_AT}|(?i: at ){_DOMAIN_LABEL}{_OBFUSCATED_DOT})"
)
# Top-level domains and file extensions, and keywords that often precede an email address.
_TLDS_AND_EXTENSIONS = "com|org|net|io|html?|php|aspx?|js|css|json|xml|pdf|txt|csv|docx?|zip|exe|png|jpg|py|md"
_CONTACT_KEYWORDS = "e?mail|contact|write|reach|send|message"
_NAME_HANDLE_PATTERN = (
    rf"(?<![\w/.-])[a-z]+[._](?!(?:{_TLDS_AND_EXTENSIONS})$)[a-z]{{2,}}[0-9]*"
)
_KEYWORD_HANDLE_PATTERN = (
    rf"\b(?:{_CONTACT_KEYWORDS})\b\W+(?:\w+ ){{0,2}}[a-z]{{2,}}[0-9]+"
)
_HANDLE = re.compile(
    rf"(?:{_NAME_HANDLE_PATTERN}|{_KEYWORD_HANDLE_PATTERN})$", re.IGNORECASE
)
# Whitespace other than a single space, next to a bracket, "@", "at" or "dot".
_MARK = r"[\[\](){}<>@]"
_GAP = r"(?:\s{2,}+|[^\S ])"
_EXTRA_WHITESPACE = (
    rf"(?:(?<={_MARK})|(?<=\bat)|(?<=\bdot)){_GAP}|(?<!\s){_GAP}(?={_MARK}|at\b|dot\b)"
)


class Transducer(NamedTuple):
    """A rule that replaces each match of ``pattern``, unless ``rewrite`` returns None.

    ``trigger`` is an RE2 prefilter. Among texts without ASCII digits, it matches every text in
    which this rule could reveal an identifier.
    """

    pattern: re.Pattern[str]
    rewrite: Callable[[re.Match[str]], str | None]
    trigger: str


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class NormalizedText:
    """A text with all transducers applied, and a mapping from its offsets to source offsets."""

    def __init__(self, source: str, homoglyphs: dict[int, str]):
        self.text = source if source.isascii() else source.translate(homoglyphs)
        self._layers = [self._apply(transducer) for transducer in TRANSDUCERS]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised text to its span in the source text, end exclusive."""
        for edits in reversed(self._layers):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> list[_Edit]:
        edits: list[_Edit] = []

        def replace(match: re.Match[str]) -> str:
            replacement = transducer.rewrite(match)
            if replacement is None:
                return match[0]
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(replace, self.text)
        return edits


@cache
def homoglyph_table() -> dict[int, str]:
    """Build a length-preserving map from homoglyphs, styled letters and decimal digits to ASCII."""
    table = {}
    for char in map(chr, range(0x80, 0x20000)):
        normalized = str(unicodedata.decimal(char, unicodedata.normalize("NFKC", char)))
        if len(normalized) == 1 and normalized.isascii():
            table[ord(char)] = normalized
    for homoglyphs, normalized in _HOMOGLYPHS.items():
        table.update(zip(map(ord, homoglyphs), normalized, strict=True))
    return table


def _source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Map the character at ``position`` in a transducer's output to its span in the input."""
    index = bisect_right(edits, position, key=attrgetter("start"))
    edit = edits[index - 1] if index else _Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    position += edit.source_end - edit.end
    return position, position + 1


def _rewrite_spelled_digits(run: re.Match[str]) -> str | None:
    words = re.findall(r"\w+", run[0].lower())
    if _AMBIGUOUS_DIGIT_WORDS.issuperset(words) or not all(
        word in _WORD_TO_DIGIT for word in words
    ):
        return None
    return "".join(_WORD_TO_DIGIT[word] for word in words)


def _rewrite_bare_at(word: re.Match[str]) -> str | None:
    """A plain "at" is an @ only with more evidence, as "look at example.com" is no address."""
    domain = _DOMAIN.match(word.string, word.end())
    if not domain:
        return None
    left_context = word.string[max(0, word.start() - 64) : word.start()]
    is_uppercase_at = word[0] == " AT " and domain[0].islower()
    return (
        "@"
        if is_uppercase_at
        or re.search(_OBFUSCATED_DOT, domain[0])
        or _HANDLE.search(left_context)
        else None
    )


TRANSDUCERS = (
    Transducer(re.compile(f"{_INVISIBLE_CHARS}+"), lambda _: "", _INVISIBLE_CHARS),
    Transducer(
        re.compile("|".join(_ESCAPES), re.IGNORECASE),
        lambda match: _ESCAPES[match[0].lower()],
        "(?i:&commat;)",
    ),
    Transducer(
        re.compile(
            rf"\b(?:{_DIGIT_WORD_PATTERN})\b(?:(?:,? |-)(?:{_DIGIT_WORD_PATTERN})\b)*+",
            re.IGNORECASE,
        ),
        _rewrite_spelled_digits,
        rf"(?i:\b(?:{'|'.join(word for word in _WORD_TO_DIGIT if word not in _AMBIGUOUS_DIGIT_WORDS)})\b)",
    ),
    Transducer(
        re.compile(r"\bplus[ -]?(?=[0-9])", re.IGNORECASE), lambda _: "+", "[0-9]"
    ),
    Transducer(
        re.compile(rf"(?=\s)(?:{_EXTRA_WHITESPACE})", re.IGNORECASE),
        lambda _: " ",
        r"(?i:[\[({<]\s*(?:at|arobase|arroba|dot)\s*[\])}>]|\sdot\s|\sat\s+[\w+-]+\.[\w+-])",
    ),
    Transducer(
        re.compile(" at ", re.IGNORECASE), _rewrite_bare_at, r"(?i: at [\w+-]+\.[\w+-])"
    ),
    Transducer(re.compile(_OBFUSCATED_AT), lambda _: "@", _OBFUSCATED_AT),
    Transducer(re.compile(_OBFUSCATED_DOT), lambda _: ".", _OBFUSCATED_DOT),
)
