"""Probability distribution functions as column expressions.

Spark SQL has no built-in equivalents, so these run as vectorised Arrow UDFs. Nulls propagate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyfit.functions import special
from tallyfit.functions.columns import ColumnLike, column


def _apply_vectorized_udf(func: Callable[..., np.ndarray], *cols: ColumnLike) -> Column:
    def evaluate(*arrays: pa.Array) -> pa.Array:
        values = (array.to_numpy(zero_copy_only=False) for array in arrays)
        return pa.array(func(*values), pa.float64(), from_pandas=True)

    udf = arrow_udf(evaluate, "double")
    return udf(*(column(col).cast("double") for col in cols))


def normal_cdf(z: ColumnLike) -> Column:
    """Return the standard normal CDF at ``z``."""
    return _apply_vectorized_udf(special.normal_cdf, z)


def normal_quantile(p: ColumnLike) -> Column:
    """Return the standard normal quantile of a probability in (0, 1)."""
    return _apply_vectorized_udf(special.normal_quantile, p)


def normal_p_value(z: ColumnLike) -> Column:
    """Return the two-sided p-value of a z statistic."""
    return _apply_vectorized_udf(
        lambda z: special.zero_small_p_values(2 * special.normal_cdf(-np.abs(z))), z
    )


def t_p_value(t: ColumnLike, df: ColumnLike) -> Column:
    """Return the two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    return _apply_vectorized_udf(
        lambda t, df: special.zero_small_p_values(special.t_two_sided_p_value(t, df)),
        t,
        df,
    )


def t_critical(df: ColumnLike, alpha: float) -> Column:
    """Return the two-sided critical value of Student's t with ``df`` degrees of freedom."""
    return _apply_vectorized_udf(lambda df: special.t_critical(alpha, df), df)


def kolmogorov_p_value(scaled_distance: ColumnLike) -> Column:
    """Return the asymptotic p-value of a Kolmogorov-Smirnov statistic scaled by ``sqrt(n)``."""
    return _apply_vectorized_udf(
        lambda x: special.zero_small_p_values(special.kolmogorov_survival(x)),
        scaled_distance,
    )


def t_test_sample_size(effect_size: ColumnLike, alpha: float, power: float) -> Column:
    """Return the sample size per arm that a two-sided t test needs to detect a given Cohen's d."""
    return _apply_vectorized_udf(
        lambda d: special.t_test_sample_size(d, alpha, power), effect_size
    )
