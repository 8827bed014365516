"""Significance tests, confidence intervals and sample sizes for trial spend and conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.experiments import (
    filter_to_arms,
    mean_confidence_intervals,
    planned_sample_sizes,
    proportion_test,
    required_sample_sizes,
    welch_test,
)
from tallyfit.plans import job
from tallyfit.sources.tables import TRIAL_VISITS


def _load_visits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return TRIAL_VISITS.read_once(spark, data_dir, ["trial_id", "arm", *columns])


@job
def trial_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean spend and its 95% confidence interval for each arm."""
    visits = filter_to_arms(_load_visits(spark, data_dir, "spend"), "arm")
    intervals = mean_confidence_intervals(visits, "spend", ["trial_id", "arm"])
    return intervals.withColumnsRenamed({"mean": "mean_spend", "std": "std_spend"})


@job
def trial_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test per trial to check whether the treatment changes mean spend."""
    return welch_test(
        _load_visits(spark, data_dir, "spend"), "arm", "spend", ["trial_id"]
    )


@job
def trial_proportion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the treatment changes the conversion rate, per trial and channel."""
    visits = _load_visits(spark, data_dir, "channel", "converted").dropna(
        subset="channel"
    )
    return proportion_test(visits, "arm", "converted", ["trial_id", "channel"])


@job
def trial_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample size per arm required to detect each trial's observed effects."""
    visits = _load_visits(spark, data_dir, "spend", "converted")
    return required_sample_sizes(
        visits, "arm", "spend", "converted", ["trial_id"]
    ).withColumnsRenamed(
        {
            "needed_for_value": "needed_for_spend",
            "needed_for_outcome": "needed_for_conversion",
        }
    )


@job
def trial_planned_sizes(
    spark: SparkSession,
    data_dir: str,
    lifts: Sequence[int] = (3, 4),
    ratios: Sequence[int] = (100, 50),
    level: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute the visits per arm a follow-up trial needs to detect a lift over the control rate."""
    visits = _load_visits(spark, data_dir, "converted")
    return planned_sample_sizes(
        visits, "arm", "converted", ["trial_id"], lifts, ratios, level, power
    )
