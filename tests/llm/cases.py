"""Edge-case rows that every text operator must handle, and shared test helpers."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tallyfit.session import create_small_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DUPLICATE_ROW = (905, "one row\nthat stands\nin the table\ntwice over")
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n\n\x0b\x0c "),
    (903, "x" * 300_000),
    (904, "\n".join(f"Wörd{n} 😀\xa0{n}" for n in range(20_000))),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (906, "an id with\ntwo different\ntexts"),
    (906, "and this is\nthe second\nof them"),
    (None, "a text\nwithout\nany id"),
    (None, None),
]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "_found",
    "_FOUND_",
    "id",
    "id_hash",
    "text_hash",
    "repeats",
    "word",
    "page",
    "a.b`c",
)


def table(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    """Create a three-partition DataFrame with extra columns that conflict with internal names."""
    df = create_small_df(spark, rows, schema).repartition(3)
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("meta"))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, asserting the conflicting columns are preserved."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def prose(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))
