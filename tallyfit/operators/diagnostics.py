"""Statistical inference and residual diagnostics for least-squares fits."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, skewness

from tallyfit.functions import special
from tallyfit.functions.columns import literal
from tallyfit.functions.probability import normal_quantile
from tallyfit.operators.binning import EqualWidthBins
from tallyfit.operators.linear import (
    INTERCEPT,
    design_rank,
    compute_errors,
    fit_ols,
    solve_min_norm,
)
from tallyfit.operators.moments import Moments
from tallyfit.operators.ranking import with_row_numbers, with_previous
from tallyfit.operators.relational import derive_columns
from tallyfit.operators.trends import fit_lines_by_group
from tallyfit.session import checkpoint_df, create_small_df


def coefficient_tests(
    spark: SparkSession,
    moments: Moments,
    features: Sequence[str],
    label: str,
    alpha: float = 0.05,
) -> DataFrame:
    """Return unscaled coefficients with classical standard errors, t tests and confidence limits.

    A collinear or saturated fit returns the minimum-norm solution without test statistics.
    """
    design = moments.select(features)
    model = fit_ols(moments, features, label)
    coefficients = model.raw_weights()
    dof = moments.n - len(coefficients)
    if design_rank(moments, features) < len(coefficients):
        sums = moments.n * design.mean
        gram = np.block([[moments.n, sums], [sums[:, None], design.gram]])
        coefficients = solve_min_norm(gram, gram @ coefficients, np.ones(len(gram)))
        dof = 0
    if dof > 0:
        r_inverse = np.linalg.inv(_design_r_factor(design))
        std_error = np.sqrt(
            compute_errors(model, moments).sse / dof * (r_inverse**2).sum(1)
        )
    else:
        dof = math.nan
        std_error = np.full(len(coefficients), math.nan)
    with np.errstate(divide="ignore", invalid="ignore"):
        t_value = coefficients / std_error
    p_value = special.zero_small_p_values(special.t_two_sided_p_value(t_value, dof))
    margin = special.t_critical(alpha, [dof]) * std_error
    interval = coefficients - margin, coefficients + margin
    columns = coefficients, std_error, t_value, p_value, *interval
    return create_small_df(
        spark,
        zip([INTERCEPT, *features], *columns, strict=True),
        "term string, coefficient double, std_error double, t_value double, p_value double,"
        " ci_low double, ci_high double",
    )


def goodness_of_fit(
    moments: Moments,
    features: Sequence[str],
    label: str,
    standardise_label: bool = False,
) -> dict[str, float]:
    """Compute R-squared, the F test and information criteria; NaN or infinite where undefined.

    With ``standardise_label``, the likelihood is computed for the label scaled to unit variance,
    which makes the criteria independent of the label's unit.
    """
    errors = compute_errors(fit_ols(moments, features, label), moments)
    n = np.float64(moments.n)
    k = np.float64(design_rank(moments, features))
    r2 = np.float64(errors.r2)
    dof = n - k if n > k else np.nan
    with np.errstate(all="ignore"):
        f_stat = (r2 / (k - 1)) / ((1 - r2) / dof)
        variance = (1 - r2 if standardise_label else errors.mse) if n > k else np.nan
        log_likelihood = -n / 2 * (np.log(2 * np.pi * variance) + 1)
        return {
            "r2": r2,
            "adj_r2": 1 - (1 - r2) * (n - 1) / dof,
            "f_stat": f_stat,
            "f_p_value": float(
                special.zero_small_p_values(special.f_survival(f_stat, k - 1, dof))
            ),
            "log_likelihood": log_likelihood,
            "aic": -2 * log_likelihood + 2 * k,
            "bic": -2 * log_likelihood + k * np.log(n),
        }


def condition_number(design: Moments) -> float:
    """Return the 2-norm condition number of the unscaled design matrix, including the intercept."""
    if design_rank(design, design.names) <= len(design.names):
        return math.nan
    return float(np.linalg.cond(_design_r_factor(design)))


def _design_r_factor(design: Moments) -> np.ndarray:
    """Return the R factor of the QR decomposition of the design matrix, including the intercept.

    Using R instead of the Gram matrix avoids squaring the condition number.
    """
    first_row = math.sqrt(design.n) * np.append(1.0, design.mean)
    centred_r = np.linalg.cholesky(design.scatter).T
    return np.vstack([first_row, np.pad(centred_r, ((0, 0), (1, 0)))])


def residual_tests(residuals: DataFrame, order_by: str) -> dict[str, float]:
    """Test the ``residual`` column for normality and autocorrelation; NaN where undefined."""
    summary = with_previous(
        residuals.select(order_by, "residual"), [order_by], "residual"
    ).agg(
        count("*"),
        skewness("residual"),
        F.kurtosis("residual") + 3,
        expr("try_divide(sum(pow(residual - previous, 2)), sum(pow(residual, 2)))"),
    )
    n, skew, kurtosis, durbin_watson = np.array(list(summary.collect()[0]), float)
    return {
        "residual_skew": skew,
        "residual_kurtosis": kurtosis,
        "jarque_bera": n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
        "omnibus": (
            _skew_z(skew, n) ** 2 + _kurtosis_z(kurtosis, n) ** 2
            if n >= 8
            else math.nan
        ),
        "durbin_watson": durbin_watson,
    }


def _skew_z(skew: float, n: float) -> float:
    """Return the z-score of a sample skewness (D'Agostino, 1970)."""
    standardised = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess_kurtosis = (
        36 * (n - 7) * (n**2 + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * excess_kurtosis / (math.sqrt(4 + 2 * excess_kurtosis) + 2)
    return np.arcsinh(standardised * math.sqrt(w2_minus_1 / 2)) / math.sqrt(
        math.log1p(w2_minus_1) / 2
    )


def _kurtosis_z(kurtosis: float, n: float) -> float:
    """Return the z-score of a sample kurtosis (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    skew = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    cube_root = np.cbrt((1 - 2 / a) / (1 + standardised * math.sqrt(2 / (a - 4))))
    return (1 - 2 / (9 * a) - cube_root) / math.sqrt(2 / (9 * a))


def residual_profile(scored: DataFrame, bins: int) -> DataFrame:
    """Summarise ``residual`` over equal-width bins of ``actual``, ``fitted`` and ``residual``."""
    binning = EqualWidthBins.fit(scored, ["actual", "fitted", "residual"], bins)
    aggregates = (
        "avg(residual) AS mean_residual",
        "sqrt(avg(residual * residual)) AS rmse",
    )
    profile = binning.summarise(
        scored, [expr(sql) for sql in aggregates], keep=["residual"]
    )
    return profile.join(
        binning.edges(scored.sparkSession), ["column_name", "bin_no"]
    ).selectExpr(
        "column_name AS axis",
        "bin_no",
        "bin_low",
        "bin_high",
        "n",
        "mean_residual",
        "rmse",
    )


def qq_points(df: DataFrame, value: str) -> DataFrame:
    """Return normal Q-Q plot points at Filliben's plotting positions, with a least-squares line."""
    ranked = with_row_numbers(df.select(value), [value])
    n = ranked.count()
    # Rank each value from the nearer tail so that the quantiles are exactly symmetric.
    tail_rank = f"least(place, {n + 1} - place)"
    first_position = literal(-math.expm1(math.log(0.5) / max(n, 1)))
    position = expr(
        f"IF({tail_rank} = 1, {first_position}, ({tail_rank} - 0.3175D) / ({n} + 0.365D))"
    )
    quantile = F.abs(normal_quantile(position)) * expr(f"sign(2 * place - {n + 1})")
    points = checkpoint_df(
        ranked.select("place", value, quantile.alias("normal_quantile"))
    )
    line = fit_lines_by_group(points, "normal_quantile", value).collect()[0]
    return derive_columns(
        points,
        {
            "line_value": f"{literal(line.intercept)} + {literal(line.slope)} * normal_quantile",
            "line_r": f"double({literal(line.correlation)})",
        },
    )
