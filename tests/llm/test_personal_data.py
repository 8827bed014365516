"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tallyfit.llm import jobs
from tallyfit.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.cases import EDGE_CASE_ROWS, collect_sorted, sort_rows, table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = {
    "jo [at] example [dot] com": ("email", "jo@example.com"),
    "jo(AT)example.com": ("email", "jo@example.com"),
    "jo dot doe at mail dot example dot org": ("email", "jo.doe@mail.example.org"),
    "jo AT example.com": ("email", "jo@example.com"),
    "jo.doe at example.com": ("email", "jo.doe@example.com"),
    "jo  [at]  example  [dot]  com": ("email", "jo@example.com"),
    "jo [at]\nexample\tdot\r\ncom": ("email", "jo@example.com"),
    "jo&#64;example&#46;com": ("email", "jo@example.com"),
    "jо＠ехаmple．соm": ("email", "jo@example.com"),
    "j\u200bo\u200b@\u200bexample.com": ("email", "jo@example.com"),
    "192[.]0[.]2[.]1": ("ip", "192.0.2.1"),
    "one nine two dot zero dot two dot one": ("ip", "192.0.2.1"),
    "４１１１ １１１１ １１１１ １１１１": ("card", "4111 1111 1111 1111"),
    "Four-one-one-one 1111 eins eins eins eins 1111": ("card", "4111 1111 1111 1111"),
    "plus one two oh two five five five zero one four three": ("phone", "+12025550143"),
    "＋1\xa0202‑555‑٠١٤٣": ("phone", "+1 202-555-0143"),
}
NON_PII_TEXTS = [
    "look at example.com",
    "see index.html at example.com",
    "download v2 at example.com or python3 at example.org",
    "we meet @ 5.30 on the dot at noon",
    "un deux trois, one dot two",
    "dos " * 17,
    "Привет, это обычный текст.",
    "4111 1111 1111 1112 or 256.1.1.1 or +1 234",
]


def is_valid_pii(pii_type: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return {
        "email": lambda: True,
        "ip": lambda: max(map(int, value.split("."))) <= 255,
        "card": lambda: 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": lambda: 9 <= len(digits) <= 15,
    }[pii_type]()


def reference_spans(text) -> list[tuple]:
    matches = (
        (pii_type, match)
        for pii_type in PII_TYPES
        for match in re.finditer(PATTERNS[pii_type], text or "")
    )
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid_pii(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_text(spark, texts) -> dict:
    return dict(
        collect_sorted(
            find_personal_data(table(spark, enumerate(texts))), "text", "spans"
        )
    )


def test_plain_spans_match_reference_regexes(spark):
    fragments = [
        *"@.. +-_(é😀a0",
        "b.c",
        "x@y.z",
        "10.0",
        "255",
        "4111111111111111",
        " one ",
        " dot ",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(3_000)
    ]
    seen_types = set()
    for text, spans in collect_spans_by_text(spark, texts).items():
        plain_spans = [
            (s["kind"], s["start"], s["end"]) for s in spans if not s["disguised"]
        ]
        assert plain_spans == reference_spans(text)
        seen_types.update(pii_type for pii_type, _, _ in plain_spans)
    assert seen_types == set(PII_TYPES)


def test_obfuscated_spans_map_to_source_offsets(spark):
    prefix = "😀 two\u200b words [dot] then write at "
    suffix = " or not."
    spans_by_text = collect_spans_by_text(
        spark, [*OBFUSCATED_PII, *(prefix + text + suffix for text in OBFUSCATED_PII)]
    )
    for obfuscated, (pii_type, value) in OBFUSCATED_PII.items():
        for text in (obfuscated, prefix + obfuscated + suffix):
            spans = [
                (s["kind"], text[s["start"] : s["end"]], s["value"])
                for s in spans_by_text[text]
            ]
            assert spans == [(pii_type, obfuscated, value)]


def test_random_obfuscations_map_to_exact_offsets(spark):
    rng, expected = random.Random(1), {}
    whitespace = [" ", "  ", "\n", " \t ", "\xa0"]
    symbol_variants = {
        "@": ["[at]", "( AT )", "{\nat}", "<arroba>"],
        ".": ["[dot]", "(  punto )", "dot"],
    }
    homoglyphs = {
        "a": "aа",
        "e": "eе",
        "o": ["o", "ο", "o\u200b"],
        "m": "mｍ",
        "1": "1１١",
    }

    def obfuscate(char: str) -> str:
        if char in symbol_variants:
            return (
                rng.choice(whitespace)
                + rng.choice(symbol_variants[char])
                + rng.choice(whitespace)
            )
        return rng.choice(homoglyphs.get(char, char))

    for pii_type, value in [
        ("email", "joanna.moore@mail.example.org"),
        ("ip", "198.51.100.17"),
    ] * 300:
        prefix = (
            "".join(rng.choices(["😀", "x  (y)  ", "\u200b", "nine ", "&#46;"], k=6))
            + "; "
        )
        obfuscated = "".join(map(obfuscate, value))
        expected[f"{prefix}{obfuscated}; (end)"] = [
            (pii_type, len(prefix), len(prefix + obfuscated), value)
        ]
    for text, spans in collect_spans_by_text(spark, expected).items():
        assert [tuple(span.values())[:4] for span in spans] == expected[text]


def test_no_false_positives_on_clean_edge_case_or_long_texts(spark):
    long_texts = [
        "a" * 400_000 + " @",
        "1" * 400_000,
        "9" * 9_000 + ".1.1.1",
        "+1" + " " * 400_000,
    ]
    rows = [*enumerate(NON_PII_TEXTS + long_texts), *EDGE_CASE_ROWS]
    actual = collect_sorted(find_personal_data(table(spark, rows)), "doc_id", "spans")
    assert actual == sort_rows((doc_id, []) for doc_id, _ in rows)
    assert find_personal_data(table(spark, [])).collect() == []


def test_redaction(spark):
    rows = [(1, "é jo [at] example.com, +378282246310005."), (2, "clean"), (3, None)]
    actual = collect_sorted(redact_personal_data(table(spark, rows)), "doc_id", "text")
    assert actual == [(1, "é <EMAIL>, <PHONE>."), (2, "clean"), (3, None)]


def test_personal_data_job(spark, corpus_dir, corpus):
    texts = dict(corpus.sql("SELECT doc_id, text FROM documents").fetchall())
    actual = jobs.personal_data(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{pii_type}"] == serialized.count(pii_type) for pii_type in PII_TYPES
        )
