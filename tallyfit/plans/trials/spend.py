"""Empirical and fitted spend distributions for each trial."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.families import FAMILIES
from tallyfit.operators.distributions import CLOSED_FORM_FAMILIES, GroupedSample
from tallyfit.operators.ranking import ecdf
from tallyfit.operators.spacings import fit_gamma_by_spacings
from tallyfit.plans import job
from tallyfit.session import checkpoint_df
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import TRIAL_VISITS

HISTOGRAM_BINS = 30
# Fitting a family with a free shape parameter requires more distinct values than parameters.
MIN_DISTINCT_FOR_DISTRIBUTION_FIT = 4


def _load_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return TRIAL_VISITS.read_once(spark, data_dir, ["trial_id", "spend"])


def _load_spend_sample(spark: SparkSession, data_dir: str) -> GroupedSample:
    return GroupedSample(_load_spend(spark, data_dir), "trial_id", "spend")


@job
def spend_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact empirical CDF of spend for each trial."""
    ecdf_df = ecdf(_load_spend(spark, data_dir), "spend", ["trial_id"])
    return ecdf_df.selectExpr("trial_id", "spend", "n AS n_at", "n_up_to", "ecdf")


@job
def spend_distribution_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank normal, exponential and uniform fits per trial; write their densities for plotting."""
    sample = _load_spend_sample(spark, data_dir)
    fits = checkpoint_df(sample.fit(list(CLOSED_FORM_FAMILIES), min_distinct=2))
    with publish(spark, output_dir) as run:
        run.write_table("densities", sample.densities(fits, HISTOGRAM_BINS))
    return fits.select(
        "trial_id",
        "family",
        "n",
        "fit_location",
        "fit_scale",
        "ks_d",
        "p_value",
        "place",
    )


@job
def spend_shape_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gamma and Student's t, with free shape, location and scale, to each trial's spend."""
    fits = _load_spend_sample(spark, data_dir).fit(
        ["gamma", "t"], MIN_DISTINCT_FOR_DISTRIBUTION_FIT
    )
    return fits.selectExpr(
        "trial_id",
        "family",
        "n",
        "fit_shapes[0] AS fit_shape",
        "fit_location",
        "fit_scale",
        "log_likelihood",
        "ks_d",
        "converged",
    )


@job
def spend_spacing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gamma to each trial's spend by maximum spacing, which also handles J-shaped data."""
    fits = fit_gamma_by_spacings(_load_spend(spark, data_dir), "trial_id", "spend")
    return fits.selectExpr("* EXCEPT (ks_d)", "fit_shape < 1 AS is_j_shaped", "ks_d")


@job
def spend_family_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 23 distribution families to each trial's spend; rank by Kolmogorov-Smirnov distance."""
    return _load_spend_sample(spark, data_dir).fit(
        list(FAMILIES), MIN_DISTINCT_FOR_DISTRIBUTION_FIT
    )
