"""The fit of every searched family against an evolutionary search from many starts."""

import numpy as np
import pytest

from tallyfit.functions.families import FAMILIES, LINE, UNIT
from tallyfit.operators.distributions import CLOSED_FORM_FAMILIES
from tallyfit.plans.trials.spend import spend_family_ranking


def max_mean_log_likelihood(name: str, x: np.ndarray, generations: int = 150) -> float:
    """Differential evolution of 60 random starts over location, scale and all shapes."""
    family = FAMILIES[name]
    draw = np.random.default_rng(0)
    values, counts = np.unique(x, return_counts=True)

    def between(share, low, high):
        return low * (high / low) ** share if low > 0 else low + (high - low) * share

    def reached(points: np.ndarray) -> np.ndarray:
        first, second, *rest = points.T[:, :, None]
        shapes = (
            between(share, *ends)
            for share, ends in zip(rest, family.shapes, strict=True)
        )
        location = x.min() - between(first**0.5, 1e-8, 300) * x.std()
        scale = between(second, 1e-4, 1e3) * x.std()
        if family.support == LINE:
            location = np.median(x) + np.sinh(7 * first - 3.5) / 2 * x.std()
        if family.support == UNIT:
            scale = x.max() - location + between(second**0.5, 1e-8, 300) * x.std()
        with np.errstate(all="ignore"):
            densities = family.log_density(
                (values - location) / scale, *shapes
            ) - np.log(scale)
            return np.nan_to_num(
                densities @ counts / len(x), nan=-np.inf, posinf=-np.inf
            )

    points = draw.random((60, 2 + len(family.shapes)))
    scores = reached(points)
    for _ in range(generations):
        a, b = points[draw.integers(60, size=(2, 60))]
        leaders = points[np.argsort(-scores)[draw.integers(15, size=60)]]
        rivals = np.clip(
            points + draw.uniform(0.4, 1, (60, 1)) * (leaders - points + a - b), 0, 1
        )
        tried = reached(rivals)
        points, scores = np.where((tried > scores)[:, None], rivals, points), np.fmax(
            tried, scores
        )
    return scores.max()


@pytest.mark.parametrize("name", sorted(FAMILIES.keys() - CLOSED_FORM_FAMILIES.keys()))
def test_no_start_finds_a_higher_likelihood(run, sql, name):
    visits = sql("SELECT DISTINCT * FROM trial_visits WHERE isfinite(spend)")
    for fit in run(spend_family_ranking).query("family == @name").itertuples():
        x = visits.spend[visits.trial_id == fit.trial_id].to_numpy()
        is_unbounded = name == "crystalball" and 11 * np.sum(x == x.max()) > len(x)
        assert (
            is_unbounded
            or fit.log_likelihood / fit.n > max_mean_log_likelihood(name, x) - 1e-3
        )
