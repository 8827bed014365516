"""Exact-size train/test splits and folds that are independent of row order and storage layout.

Rows are ranked by a hash of their key without being sorted or shuffled: a few counting passes find
the hash boundaries between parts. A split is then a column expression that can be applied to any
table with the same key. Keys must be unique.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyfit.functions.columns import column, literal, quoted
from tallyfit.functions.draws import DEFAULT_SEED, hash_sql, seeded_hash_sql
from tallyfit.operators.ranking import with_row_numbers
from tallyfit.session import limit

# Sentinel fold index for the test set.
TEST_FOLD = -1
_BITS_PER_PASS = 10
_LISTED_DRAWS = 4_096
_MIN_HASH = -(2**63)
_RANGE_KEYS = ("run", "stratum", "low")

Stratum = int | str | None
_RunStratum = tuple[int, Stratum]


@dataclass(frozen=True)
class Split:
    """An assignment of keys to the test set or to a fold of the training set.

    ``parts`` lists each stratum's parts in hash order, as (fold or -1, inclusive maximum hash).
    """

    key: str
    seed: int
    strata: str | None
    parts: dict[Stratum, list[tuple[int, int]]]
    n_test: int
    n_train: int

    @property
    def part_sql(self) -> str:
        """SQL expression for a row's fold index, or -1 for test rows."""
        cases = [
            f"WHEN {self._up_to_sql(stratum, max_hash)} THEN {part}"
            for stratum, parts in self.parts.items()
            for part, max_hash in parts
        ]
        return f"CASE {' '.join(cases)} ELSE 0 END" if cases else "0"

    @property
    def is_test_sql(self) -> str:
        """SQL predicate that is true for test rows."""
        predicates = [
            self._up_to_sql(stratum, max_hash)
            for stratum, parts in self.parts.items()
            for part, max_hash in parts
            if part == TEST_FOLD
        ]
        return f"({' OR '.join(predicates) or 'false'})"

    @property
    def side(self) -> Column:
        """The ``side`` column: ``'train'`` or ``'test'``."""
        return expr(f"IF({self.is_test_sql}, 'test', 'train') AS side")

    @property
    def fold(self) -> Column:
        """The ``fold`` column, which is null for test rows."""
        return expr(f"nullif({self.part_sql}, {TEST_FOLD}) AS fold")

    def train(self, df: DataFrame) -> DataFrame:
        """Return the training rows of ``df``."""
        return df.filter(f"NOT {self.is_test_sql}")

    def test(self, df: DataFrame) -> DataFrame:
        """Return the test rows of ``df``."""
        return df.filter(self.is_test_sql)

    def _up_to_sql(self, stratum: Stratum, max_hash: int) -> str:
        predicate = f"{hash_sql(self.key, seed=self.seed)} <= {literal(max_hash)}"
        return (
            f"{quoted(self.strata)} <=> {literal(stratum)} AND {predicate}"
            if self.strata
            else predicate
        )


def holdout(
    df: DataFrame,
    key: str,
    test_share: float,
    folds: int = 1,
    strata: str | None = None,
    max_test_rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold out ``test_share`` of the rows, rounded up, and split the rest into balanced folds.

    With ``strata``, class proportions are preserved in the test set and in each fold.
    """
    return repeated_holdouts(df, key, test_share, [seed], folds, strata, max_test_rows)[
        0
    ]


def kfold(
    df: DataFrame,
    key: str,
    folds: int,
    strata: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Randomly assign rows to folds whose sizes differ by at most one, overall and per stratum."""
    return holdout(df, key, 0.0, folds, strata, seed=seed)


def repeated_holdouts(
    df: DataFrame,
    key: str,
    test_share: float,
    seeds: Sequence[int],
    folds: int = 1,
    strata: str | None = None,
    max_test_rows: int | None = None,
) -> list[Split]:
    """Compute one :func:`holdout` per seed, sharing the same few passes over the data."""
    if not 0 <= test_share <= 1 or folds < 1:
        raise ValueError("the test share must lie in [0, 1] and there must be a fold")
    hashes_sql = ", ".join(hash_sql(key, seed=seed) for seed in seeds)
    stratum_sql = quoted(strata) if strata else "0"
    hashes_df = df.selectExpr(
        f"{stratum_sql} AS stratum", f"posexplode(array({hashes_sql})) AS (run, draw)"
    )

    def get_part_sizes(counts: dict[Stratum, int]) -> dict[Stratum, dict[int, int]]:
        return _part_sizes(counts, test_share, folds, max_test_rows)

    def get_boundary_ranks(counts: dict[Stratum, int]) -> dict[Stratum, list[int]]:
        return {
            s: list(accumulate(sizes.values()))
            for s, sizes in get_part_sizes(counts).items()
        }

    counts, max_hashes = _order_statistics(hashes_df, len(seeds), get_boundary_ranks)
    sizes = get_part_sizes(counts)
    n_test = sum(parts.get(TEST_FOLD, 0) for parts in sizes.values())
    return [
        Split(
            key,
            seed,
            strata,
            {
                s: list(zip(parts, max_hashes[run, s], strict=True))
                for s, parts in sizes.items()
            },
            n_test,
            sum(counts.values()) - n_test,
        )
        for run, seed in enumerate(seeds)
    ]


def held_out_rows(df: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Return each row once for every split from :func:`repeated_holdouts` that holds it out.

    The ``run`` column is the split's index. Splits are passed as data to one small expression,
    because a separate expression per split would be too large for the JVM to compile.
    """
    ranges_sql = ", ".join(
        f"struct({run}, {literal(split.seed)}, {literal(stratum)}, {literal(max_hash)})"
        for run, split in enumerate(splits)
        for stratum, parts in split.parts.items()
        for part, max_hash in parts
        if part == TEST_FOLD
    )
    if not ranges_sql:
        return df.selectExpr("*", "0 AS run").filter("false")
    key, strata = splits[0].key, splits[0].strata
    return (
        df.selectExpr(
            "*", f"inline(array({ranges_sql})) AS (run, _seed, _stratum, _last)"
        )
        .filter(f"{quoted(strata) if strata else 0} <=> _stratum")
        .filter(f"{seeded_hash_sql('_seed', key)} <= _last")
        .drop("_seed", "_stratum", "_last")
    )


def sequential_folds_sql(df: DataFrame, key: str, folds: int) -> str:
    """Return SQL for contiguous, unshuffled folds in key order. Earlier folds get any extra rows."""
    numbered_df = with_row_numbers(df.select(column(key).alias("key")), ["key"])
    fold_ends = list(accumulate(_even_fold_sizes(numbered_df.count(), folds)))
    boundary_keys = dict(
        numbered_df.filter(col("place").isin(fold_ends))
        .select("place", "key")
        .collect()
    )
    cases = [
        f"WHEN {quoted(key)} <= {literal(boundary_keys.get(end))} THEN {fold}"
        for fold, end in enumerate(fold_ends)
    ]
    return f"CASE {' '.join(cases)} END"


def _even_fold_sizes(n: int, folds: int, remainder_offset: int = 0) -> list[int]:
    return [
        n // folds + ((fold - remainder_offset) % folds < n % folds)
        for fold in range(folds)
    ]


def _part_sizes(
    counts: dict[Stratum, int], test_share: float, folds: int, max_test_rows: int | None
) -> dict[Stratum, dict[int, int]]:
    """Return the size of every non-empty part of every stratum.

    Test rows are allocated by the largest remainder method. Each stratum's extra rows go to folds
    round-robin, continuing where the previous stratum stopped, to keep the folds balanced overall.
    """
    total = sum(counts.values())
    n_test = math.ceil(Fraction(str(test_share)) * total)
    if max_test_rows is not None:
        n_test = min(n_test, max_test_rows)
    strata = sorted(counts, key=lambda s: (-(counts[s] * n_test % total), repr(s)))
    remainder = n_test - sum(counts[s] * n_test // total for s in strata)
    sizes, n_assigned = {}, 0
    for i, stratum in enumerate(strata):
        test_size = counts[stratum] * n_test // total + (i < remainder)
        train_size = counts[stratum] - test_size
        parts = enumerate(
            [test_size, *_even_fold_sizes(train_size, folds, n_assigned)],
            start=TEST_FOLD,
        )
        sizes[stratum] = {part: size for part, size in parts if size}
        n_assigned += train_size
    return sizes


def _order_statistics(
    hashes_df: DataFrame,
    n_runs: int,
    get_ranks: Callable[[dict[Stratum, int]], dict[Stratum, list[int]]],
) -> tuple[dict[Stratum, int], dict[_RunStratum, list[int]]]:
    """Return each stratum's row count and the hashes at the requested ranks per run and stratum.

    Uses radix selection: each search tracks a range of ``2**bits`` hash values and a rank within
    it, and each pass narrows the range with a histogram. The amount of data collected to the driver
    does not grow with the row count.
    """
    bits = 64
    full_range_df = hashes_df.withColumn("low", lit(_MIN_HASH))
    histograms = _histograms(
        full_range_df, bits, n_runs * limit(hashes_df.sparkSession, "maxStrata")
    )
    counts = {
        stratum: int(histogram.sum())
        for (_, stratum, _), histogram in histograms.items()
    }
    ranks = get_ranks(counts)
    searches = {
        (run, s): [(low, rank) for rank in ranks[s]] for run, s, low in histograms
    }
    while True:
        bits, max_bucket_size = bits - _BITS_PER_PASS, 0
        for group, group_searches in searches.items():
            for i, (low, rank) in enumerate(group_searches):
                bucket_sizes = histograms[(*group, low)]
                bucket = int(np.searchsorted(np.cumsum(bucket_sizes), rank))
                group_searches[i] = (
                    low + (bucket << bits),
                    rank - int(bucket_sizes[:bucket].sum()),
                )
                max_bucket_size = max(max_bucket_size, bucket_sizes[bucket])
        range_ids = {
            literal(low + run)
            for (run, _), group_searches in searches.items()
            for low, _ in group_searches
        }
        candidates_df = hashes_df.withColumn(
            "low", expr(f"draw & {literal(-(2**bits))}")
        ).filter(f"low + run IN ({', '.join(range_ids) or 'NULL'})")
        if max_bucket_size <= _LISTED_DRAWS:
            break
        if bits < _BITS_PER_PASS:
            raise ValueError("a split needs unique keys")
        histograms = _histograms(candidates_df, bits, len(range_ids) * len(counts))
    hashes_by_range = defaultdict(list)
    for *range_key, hash_value in _rows(candidates_df.select(*_RANGE_KEYS, "draw")):
        hashes_by_range[tuple(range_key)].append(hash_value)
    return counts, {
        group: [
            sorted(hashes_by_range[(*group, low)])[rank - 1]
            for low, rank in group_searches
        ]
        for group, group_searches in searches.items()
    }


def _histograms(hashes_df: DataFrame, bits: int, most: int) -> dict[tuple, np.ndarray]:
    """Count rows per bucket in each range of ``2**bits`` hashes, allowing up to ``most`` ranges."""
    shift = bits - _BITS_PER_PASS
    n_buckets = 2**_BITS_PER_PASS
    bucket_col = expr(f"shiftright(draw, {shift}) - shiftright(low, {shift}) AS part")
    histograms = defaultdict(lambda: np.zeros(n_buckets, np.int64))
    for *range_key, bucket, n in _rows(
        hashes_df.groupBy(*_RANGE_KEYS, bucket_col).count().limit(most * n_buckets + 1)
    ):
        histograms[tuple(range_key)][bucket] = n
        if len(histograms) > most:
            raise ValueError(
                "a split has more strata than spark.tallyfit.maxStrata allows"
            )
    return histograms


def _rows(df: DataFrame) -> Iterator[tuple]:
    return zip(*(values.to_pylist() for values in df.toArrow().columns), strict=True)
