"""Deterministic ranking of features and candidates by score.

Mathematically equal scores can differ by floating-point error, which depends on partitioning.
Treating close scores as tied, and breaking ties by name, keeps every ranking reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import TypeVar

RELATIVE_TOLERANCE = 1e-9

Name = TypeVar("Name")


def group_tied_scores(
    scores: Mapping[Name, float | None], descending: bool = True
) -> list[list[Name]]:
    """Group names by tied score, best group first and each sorted by name. None and NaN come last."""
    valid_scores = {
        name: s for name, s in scores.items() if s is not None and not math.isnan(s)
    }
    groups: list[list[Name]] = []
    for name in sorted(valid_scores, key=valid_scores.get, reverse=descending):
        if groups and math.isclose(
            valid_scores[name], valid_scores[groups[-1][-1]], rel_tol=RELATIVE_TOLERANCE
        ):
            groups[-1].append(name)
        else:
            groups.append([name])
    groups.append([name for name in scores if name not in valid_scores])
    return [sorted(group) for group in groups if group]


def ranked(scores: Mapping[Name, float | None], descending: bool = True) -> list[Name]:
    """Return the names sorted by score, best first."""
    return [name for group in group_tied_scores(scores, descending) for name in group]


def dense_ranks(scores: Mapping[Name, float | None]) -> dict[Name, int]:
    """Return the dense rank of each name, starting at 1 for the highest score."""
    return {
        name: rank
        for rank, group in enumerate(group_tied_scores(scores), 1)
        for name in group
    }


def highest(scores: Mapping[Name, float | None]) -> Name | None:
    """Return the name with the highest score; on ties, the name that sorts first."""
    return next(iter(ranked(scores)), None)


def find_lowest_scoring(scores: Mapping[Name, float | None]) -> Name | None:
    """Return the name with the lowest score; on ties, the name that sorts first."""
    return next(iter(ranked(scores, descending=False)), None)


def find_weakest_feature(coefficients: Mapping[str, float], tolerance: float) -> str:
    """Return the feature with the smallest absolute coefficient; on ties, the name that sorts last."""
    min_magnitude = min(map(abs, coefficients.values()))
    return max(
        name
        for name, value in coefficients.items()
        if abs(value) <= min_magnitude + tolerance
    )
