"""Literal, case-sensitive string operations on full texts. Null input returns null."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    instr,
    lit,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
)

from tallyfit.functions.columns import ColumnLike, column


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return "".join("\\" + char if char in r"\.[]{}()*+?^$|" else char for char in text)


def text_after(text: ColumnLike, delimiter: str) -> Column:
    """Return the text after the first ``delimiter``, or the full text if it is not found."""
    text = column(text)
    position = instr(text, delimiter)
    return when(position > 0, substr(text, position + len(delimiter))).otherwise(text)


def match_offsets(text: ColumnLike, needle: str) -> Column:
    """Return the 0-based code point offset of every match of ``needle``, including overlaps.

    The text is split into characters once. Taking a substring at every offset would be quadratic,
    because UTF-8 has no random access.
    """
    if not needle:
        raise ValueError("the needle must not be empty")
    text = column(text)

    def find_offsets(chars: Column) -> Column:
        return F.filter(
            sequence(lit(0), size(chars) - len(needle)),
            lambda start: reduce(
                and_, (chars[start + i] == char for i, char in enumerate(needle))
            ),
        )

    offsets = transform(array(split(text, "")), find_offsets)[0]
    return when(text.contains(needle), offsets).when(text.isNotNull(), array())


def replace_text(text: ColumnLike, old: str, new: str = "") -> Column:
    """Replace every occurrence of ``old`` with ``new``, which defaults to an empty string."""
    return replace(column(text), lit(old), lit(new))


def split_text(text: ColumnLike, delimiter: str) -> Column:
    """Split on a literal ``delimiter``, keeping empty strings."""
    return split(column(text), escape_regex(delimiter))


def join_text(parts: ColumnLike, delimiter: str) -> Column:
    """Join an array of strings with ``delimiter``. This is the inverse of :func:`split_text`."""
    return array_join(column(parts), delimiter)
