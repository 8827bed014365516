"""Array column expressions whose cost is linear in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(stop: Column) -> Column:
    """Return the integers in ``[0, stop)``; empty if ``stop`` is null or not positive."""
    return when(stop > 0, sequence(lit(0), stop - 1)).otherwise(array())


def merge_spans(starts: Column, length: int) -> Column:
    """Merge overlapping or adjacent spans of a fixed ``length``, given ascending ``starts``.

    Returns an array of ``(start, end)`` structs, with ``end`` exclusive.
    """

    def merge(positions: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(right - left > length, lit(True))

        first_starts = F.filter(
            positions, lambda start, i: has_gap(get(positions, i - 1), start)
        )
        last_starts = F.filter(
            positions, lambda start, i: has_gap(start, get(positions, i + 1))
        )
        return zip_with(
            first_starts,
            last_starts,
            lambda first, last: struct(
                first.alias("start"), (last + length).alias("end")
            ),
        )

    return let(starts, merge)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint ``(start, end)`` spans."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])
