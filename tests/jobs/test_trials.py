"""Test A/B statistics, distribution fits and simulations against reference implementations."""

import itertools
import math
from statistics import NormalDist

import numpy as np
import pytest

from tallyfit.operators.experiments import planned_sample_sizes
from tallyfit.plans.accounts.revenue import unit_loss_risk, vendor_revenue_sql
from tallyfit.plans.trials import arms, spend
from tests import brute_force as bf
from tests.brute_force import assert_close

normal_cdf = np.vectorize(NormalDist().cdf)


@pytest.fixture(scope="module")
def visits(sql):
    rows = sql("SELECT DISTINCT * FROM trial_visits")
    return rows.assign(
        spend=bf.finite(rows.spend), converted=rows.converted.astype(float)
    )


@pytest.fixture(scope="module")
def spends(visits):
    return {
        trial_id: np.sort(x.dropna())
        for trial_id, x in visits.groupby("trial_id").spend
    }


def split_by_arm(visits, column):
    return [visits[column][visits.arm == arm].dropna() for arm in "AB"]


def ks_distance(fitted_cdf):
    ecdf = np.arange(len(fitted_cdf) + 1) / len(fitted_cdf)
    return max((ecdf[1:] - fitted_cdf).max(), (fitted_cdf - ecdf[:-1]).max())


def test_mean_confidence_intervals(run, visits):
    actual = run(arms.trial_mean_intervals).set_index(["trial_id", "arm"]).sort_index()
    valid_visits = visits[visits.arm.isin(["A", "B"])].dropna(subset="spend")
    expected = valid_visits.groupby(["trial_id", "arm"]).spend.agg(
        ["size", "mean", "std"]
    )
    assert_close(actual[["n", "mean_spend", "std_spend"]], expected)
    assert actual.ci_low.isna().equals(actual.n == 1)
    for n, mean, std, low, high in actual.dropna().itertuples(index=False):
        tail_prob = bf.t_tail((high - mean) / std * math.sqrt(n), n - 1)
        assert_close([tail_prob, low + high], [0.05, 2 * mean])


def assert_one_row_per_key(actual, visits, keys, required_columns=()):
    """Assert one result row per distinct key among the valid visits in arms A and B."""
    valid_visits = visits[visits.arm.isin(["A", "B"])].dropna(
        subset=[*keys, *required_columns]
    )
    bf.assert_same_rows(actual[keys], valid_visits[keys].drop_duplicates())


def test_welch_t_test(run, visits):
    assert_one_row_per_key(run(arms.trial_welch_test), visits, ["trial_id"], ["spend"])
    for row in run(arms.trial_welch_test).itertuples():
        a, b = split_by_arm(visits[visits.trial_id == row.trial_id], "spend")
        assert_close(row[2:6], [len(a), len(b), a.mean(), b.mean()])
        expected = [np.nan] * 3
        if min(len(a), len(b)) > 1:
            va, vb = a.var() / len(a), b.var() / len(b)
            t = (b.mean() - a.mean()) / math.sqrt(va + vb)
            dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
            expected = [t, dof, bf.t_tail(t, dof)]
        assert_close([row.t_value, row.deg_freedom, row.p_value], expected, 1e-6)
        assert row.significant == (expected[2] < 0.05)


def test_two_proportion_z_test(run, visits):
    assert_one_row_per_key(
        run(arms.trial_proportion_test), visits, ["trial_id", "channel"], ["converted"]
    )
    groups = dict(list(visits.groupby(["trial_id", "channel"])))
    for row in run(arms.trial_proportion_test).itertuples():
        a, b = split_by_arm(groups[row.trial_id, row.channel], "converted")
        pooled = (a.sum() + b.sum()) / (len(a) + len(b))
        z = np.nan
        if len(a) and len(b) and 0 < pooled < 1:
            z = (b.mean() - a.mean()) / math.sqrt(
                pooled * (1 - pooled) * (1 / len(a) + 1 / len(b))
            )
        p_value = math.erfc(abs(z) / math.sqrt(2))
        assert_close(
            row[3:], [len(a), len(b), a.mean(), b.mean(), z, p_value, p_value < 0.05]
        )


def t_test_power(effect_size, n):
    """Compute two-sample t-test power by integrating over the sample standard deviation.

    The critical value is found by bisection.
    """
    dof, low, high = 2 * n - 2, 1.9, 4.4
    for _ in range(40):
        critical = (low + high) / 2
        low, high = (
            (critical, high) if bf.t_tail(critical, dof) > 0.05 else (low, critical)
        )
    s = np.linspace(max(1e-9, 1 - 9 / math.sqrt(dof)), 1 + 9 / math.sqrt(dof), 2001)
    density = np.exp((dof - 1) * np.log(s) - dof * (s**2 - 1) / 2)
    noncentrality = effect_size * math.sqrt(n / 2)
    rejection_prob = normal_cdf(noncentrality - critical * s) + normal_cdf(
        -noncentrality - critical * s
    )
    return density @ rejection_prob / density.sum()


def test_sample_sizes(run, visits):
    assert_one_row_per_key(run(arms.trial_sample_sizes), visits, ["trial_id"])
    for trial_id, d, h, n_spend, n_conversion in run(
        arms.trial_sample_sizes
    ).to_numpy():
        trial_visits = visits[visits.trial_id == trial_id]
        (a, b), conversions = split_by_arm(trial_visits, "spend"), split_by_arm(
            trial_visits, "converted"
        )
        assert_close(d, (b.mean() - a.mean()) / math.sqrt((a.var() + b.var()) / 2))
        assert_close(
            [h], np.diff([2 * np.arcsin(math.sqrt(arm.mean())) for arm in conversions])
        )
        if n_spend < 3000:
            assert t_test_power(d, n_spend) >= 0.8
            assert n_spend == 2 or t_test_power(d, n_spend - 1) < 0.8
        if abs(h) >= 1e-6:
            shifts = h * np.sqrt(np.array([n_conversion - 1, n_conversion]) / 2)
            power_below_n, power_at_n = normal_cdf(shifts - 1.95996398454) + normal_cdf(
                -shifts - 1.95996398454
            )
            assert power_below_n < 0.8 <= power_at_n


def test_planned_sample_sizes(run, visits):
    actual = run(arms.trial_planned_sizes)
    controls = (
        visits[visits.arm == "A"]
        .dropna(subset="converted")
        .groupby("trial_id")
        .converted
    )
    keys = itertools.product(controls.groups, (3, 4), (50, 100))
    assert sorted(zip(actual.trial_id, actual.lift_points, actual.ratio_pct)) == list(
        keys
    )
    for row in actual.itertuples():
        control = controls.get_group(row.trial_id)
        ratio = row.ratio_pct / 100
        rates = [control.mean(), control.mean() + row.lift_points / 100]
        [h] = np.diff(2 * np.arcsin(np.sqrt(rates)))
        assert_close(row[4:8], [len(control), *rates, h])
        shifts = h * np.sqrt(
            np.array([row.needed_a - 1, row.needed_a]) * ratio / (1 + ratio)
        )
        power_below_n, power_at_n = normal_cdf(shifts - 1.95996398454) + normal_cdf(
            -shifts - 1.95996398454
        )
        assert power_below_n < 0.8 <= power_at_n
        assert (
            row.needed_b
            == math.ceil(ratio * row.needed_a)
            == row.needed_total - row.needed_a
        )


def test_planned_sample_sizes_at_boundary_rates(spark):
    rows = [(rate, "A", n < rate) for rate in (9, 97, 98) for n in range(100)]
    df = spark.createDataFrame(
        [*rows, (9, "B", True)], "rate int, arm string, hit boolean"
    )
    actual = planned_sample_sizes(df, "arm", "hit", ["rate"], [3], [100]).orderBy(
        "rate"
    )
    assert [row.needed_total for row in actual.collect()] == [2 * 1_632, 2 * 130, None]


def test_closed_form_fits(run, spends):
    actual = run(spend.spend_distribution_fit)
    assert len(actual) == 3 * sum(len(set(x)) > 1 for x in spends.values())
    assert_close(actual.place, actual.groupby("trial_id").ks_d.rank(method="first"))
    for row in actual.itertuples():
        x = spends[row.trial_id]
        location, scale, cdf = {
            "norm": (x.mean(), x.std(), normal_cdf),
            "expon": (x[0], x.mean() - x[0], lambda z: 1 - np.exp(-z)),
            "uniform": (x[0], x[-1] - x[0], lambda z: z),
        }[row.family]
        d = ks_distance(cdf((x - location) / scale))
        p_value = -2 * sum(
            (-1) ** k * math.exp(-2 * k * k * len(x) * d * d) for k in range(1, 200)
        )
        assert_close(row[3:8], [len(x), location, scale, d, p_value])


def log_density(family, x, shape, location, scale):
    z = (x - location) / scale
    if family == "gamma":
        return (shape - 1) * np.log(z) - z - math.lgamma(shape) - math.log(scale)
    constant = (
        math.lgamma((shape + 1) / 2)
        - math.lgamma(shape / 2)
        - math.log(shape * math.pi) / 2
    )
    return constant - (shape + 1) / 2 * np.log1p(z**2 / shape) - math.log(scale)


def grid_search_best_fit(family, x):
    log_likelihoods = []
    for shape in np.geomspace(1, 1000, 25):
        if family == "gamma":
            offsets = np.r_[1e-9, np.geomspace(1e-3, 40, 60)] * x.std()
            fits = [
                (x[0] - offset, (x.mean() - x[0] + offset) / shape)
                for offset in offsets
            ]
        else:
            location, scale = np.median(x), x.std()
            for _ in range(40):
                weight = (shape + 1) / (shape + ((x - location) / scale) ** 2)
                location = weight @ x / weight.sum()
                scale = math.sqrt(weight @ (x - location) ** 2 / weight.sum())
            fits = [(location, scale)]
        log_likelihoods += [log_density(family, x, shape, *fit).sum() for fit in fits]
    return max(log_likelihoods)


def test_shape_fits_maximize_likelihood(run, spends):
    actual = run(spend.spend_shape_fit)
    assert len(actual) == 2 * sum(len(set(x)) > 3 for x in spends.values())
    assert actual.converged.all() and actual.fit_shape.between(1, 1000).all()
    for row in actual.itertuples():
        x, parameters = spends[row.trial_id], (
            row.fit_shape,
            row.fit_location,
            row.fit_scale,
        )
        assert_close(row.log_likelihood, log_density(row.family, x, *parameters).sum())
        assert row.log_likelihood >= grid_search_best_fit(row.family, x) - 1e-4 * len(x)
        # Compute the CDF by integrating the density from the location parameter to each value.
        nodes, weights = np.polynomial.legendre.leggauss(200)
        offsets = x - row.fit_location
        quadrature_points = row.fit_location + offsets[:, None] * (nodes + 1) / 2
        area = (
            np.exp(log_density(row.family, quadrature_points, *parameters))
            @ weights
            * offsets
            / 2
        )
        assert_close(row.ks_d, ks_distance(area + (row.family == "t") / 2), 1e-5)


def test_family_ranking(run, spends):
    actual = run(spend.spend_family_ranking)
    expected_counts = {
        trial_id: 23 for trial_id, x in spends.items() if len(set(x)) > 3
    }
    assert dict(actual.groupby("trial_id").place.nunique()) == expected_counts
    assert actual.converged.all() and set(actual.outcome) == {"maximum", "on_bound"}
    assert np.isfinite(actual[["log_likelihood", "ks_d"]]).all(axis=None)
    for _, fits in actual.dropna().sort_values("place").groupby("trial_id"):
        assert (
            fits.ks_d.round(8).is_monotonic_increasing and fits.p_value.iloc[0] > 0.01
        )
    # With enough samples for a clear maximum, a family fits at least as well as its nested families.
    mean_loglik = actual.assign(mean=actual.log_likelihood / actual.n).query("n >= 100")
    mean_loglik = mean_loglik.pivot(index="trial_id", columns="family")
    nested_families = {
        "chi2": "gamma",
        "gamma": "expon",
        "genexpon": "expon",
        "gengamma": "gamma",
        "gennorm": "norm",
        "invgauss": "wald",
        "ncx2": "chi2",
        "pearson3": "gamma",
        "bradford": "uniform",
    }
    for general, nested in nested_families.items():
        assert (
            mean_loglik["mean"][general] - mean_loglik["mean"][nested]
        ).min() > -2e-3


def test_simulated_profit_matches_unit_history(run, sql):
    actual = run(unit_loss_risk).set_index("unit_id").sort_index()
    ledger = sql("SELECT * EXCLUDE ledger_month FROM unit_ledger").set_index("unit_id")
    units = (bf.finite(ledger).dropna() * [1, -1, -1]).groupby("unit_id")
    has_history = units.size() > 1
    mean = units.mean().sum(axis=1)[has_history]
    sd = np.sqrt(units.var().sum(axis=1))[has_history]
    assert_close(actual.iloc[:, :3].T, [units.size()[has_history], mean, sd])
    assert ((actual.profit_mean - mean).abs() < 0.3 * sd).all()
    assert ((actual.profit_sd / sd - 1).abs() < 0.22).all()
    assert ((actual.loss_share - normal_cdf(-mean / sd)).abs() < 0.15).all()
    assert ((actual.profit_max - mean) / sd).between(1.5, 8).all()
    assert ((mean - actual.profit_min) / sd).between(1.5, 8).all()


def test_vendor_revenue_filters_by_vendor_list(run):
    unfiltered = run(vendor_revenue_sql)
    vendor_ids = tuple(map(int, unfiltered.vendor_id.unique()[:2]))
    expected = unfiltered[unfiltered.vendor_id.isin(vendor_ids)]
    bf.assert_same_rows(run(vendor_revenue_sql, vendors=vendor_ids), expected)
    assert run(vendor_revenue_sql, vendors=()).empty
