"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text, and again after :mod:`tallyfit.llm.disguises` has normalised
it, to catch obfuscated values. Spans found in the normalised text are mapped back to source
offsets. Detection takes a single pass with no shuffle. A vectorised prefilter skips texts that no
detector or transducer can match.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyfit.llm.disguises import TRANSDUCERS, NormalizedText, homoglyph_table
from tallyfit.llm.rows import DEFAULT_FIELDS, DocumentFields
from tallyfit.llm.words import map_text_chunks

PII_TYPES = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string, disguised: boolean>>"
# The lookbehinds and possessive quantifiers keep the search linear without changing the matches.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match: its source code point offsets (end exclusive) and de-obfuscated ``value``."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool = False


def find_personal_data(
    docs: DataFrame, fields: DocumentFields = DEFAULT_FIELDS
) -> DataFrame:
    """Add ``spans``, an array of :class:`Span` sorted by start, then in :data:`PII_TYPES` order.

    Plain spans are the leftmost non-overlapping matches of each type that pass validation: IP
    octets up to 255, 12 to 19 card digits with a valid Luhn checksum, or a plus sign and 9 to 15
    phone digits. Obfuscated spans are added to these and may overlap them. All rows are preserved,
    including duplicates. Null and empty texts have no spans, and invalid UTF-8 bytes are treated
    as U+FFFD.
    """
    spans = _map_pii_spans(fields.text, lambda text, detected: detected, _SPANS_SCHEMA)
    return docs.withColumn("spans", coalesce(spans, array()))


def redact_personal_data(
    docs: DataFrame, fields: DocumentFields = DEFAULT_FIELDS
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``<EMAIL>``.

    Overlapping spans share one placeholder. Texts without spans, including nulls, are unchanged.
    """
    redacted = _map_pii_spans(fields.text, _redact_spans, "string")
    return docs.withColumn(fields.text_name, coalesce(redacted, fields.text))


def _map_pii_spans(
    text: Column, func: Callable[[str, list[Span]], object], return_type: str
) -> Column:
    """Apply ``func`` to each text and its PII spans, returning null for texts without spans."""
    homoglyphs = homoglyph_table()
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    triggers = [
        f"[0-9@{''.join(map(chr, homoglyphs))}]",
        *(transducer.trigger for transducer in TRANSDUCERS),
    ]

    def scan_chunk(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        is_candidate = pc.match_substring_regex(texts, "|".join(triggers))
        for row in pc.indices_nonzero(is_candidate).to_pylist():
            source = texts[row].as_py()
            if spans := _find_all_spans(source, homoglyphs):
                results[row] = func(source, spans)
        return pa.array(results, arrow_type)

    return map_text_chunks(scan_chunk, make_valid_utf8(text), return_type)


def _find_all_spans(source: str, homoglyphs: dict[int, str]) -> list[Span]:
    plain_spans = {kind: list(_detect_spans(kind, source)) for kind in PII_TYPES}
    spans = [span for kind_spans in plain_spans.values() for span in kind_spans]
    normalised = NormalizedText(source, homoglyphs)
    for kind in PII_TYPES if normalised.text != source else ():
        for span in _detect_spans(kind, normalised.text):
            start, end = normalised.source_span(span.start, span.end)
            index = bisect_right(plain_spans[kind], start, key=attrgetter("start"))
            is_covered = index > 0 and plain_spans[kind][index - 1].end >= end
            if (
                not is_covered
                and source[start:end] != span.value
                and _is_plausible(span)
            ):
                spans.append(Span(kind, start, end, span.value, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _detect_spans(kind: str, text: str) -> Iterator[Span]:
    find_matches, is_valid = _DETECTORS[kind]
    return (
        Span(kind, *match.span(), match[0])
        for match in find_matches(text)
        if is_valid(match[0])
    )


def _find_emails(text: str) -> Iterator[re.Match[str]]:
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos):
        yield match
        pos = match.end()


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_plausible(span: Span) -> bool:
    """Reject false positives from normalised prose, such as "meet @ 5.30" or a repeated digit."""
    if span.kind == "email":
        return re.search(r"\.[A-Za-z]{2,}$", span.value) is not None
    return span.kind == "ip" or len(set(_digits(span.value))) > 1


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, pos = [], 0
    for span in spans:
        if span.start >= pos:
            parts += [text[pos : span.start], f"<{span.kind.upper()}>"]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])


_DETECTORS = {
    "email": (_find_emails, bool),
    "ip": (_IP.finditer, _is_ip),
    "card": (_CARD.finditer, _is_card),
    "phone": (_PHONE.finditer, _is_phone),
}
