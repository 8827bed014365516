"""Compare hand-picked feature sets over repeated holdouts, refitting all preprocessing per split.

Rerunning the job for each split would take 50 nearest-neighbour searches and 200 fits. Instead,
each row carries a bitmask of the runs in which it is held out. All runs share one wider neighbour
search, a row is duplicated only when runs impute it differently, and all fits share their passes
over the data.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.functions.columns import array_sql, element_at_sql
from tallyfit.operators.blocks import aggregate_batches, to_matrix
from tallyfit.operators.encoding import LevelSummary, level_summary_aggregates
from tallyfit.operators.imputation import Imputer
from tallyfit.operators.joins import Lookup, shuffle_join
from tallyfit.operators.logistic import (
    MAX_SAMPLES,
    LogisticFit,
    TrainingSamples,
    logistic_trainer,
)
from tallyfit.operators.metrics import ConfusionCounts, summarise_metrics
from tallyfit.operators.profile import level_counts
from tallyfit.operators.relational import derive_columns
from tallyfit.operators.splits import Split, held_out_rows, repeated_holdouts
from tallyfit.plans import job
from tallyfit.plans.credit.model import (
    BAD_LOAN_COST,
    DECISION_THRESHOLD,
    MODEL_FEATURES,
)
from tallyfit.plans.credit.preparation import (
    KEY,
    LABEL,
    NUM_NEIGHBOURS,
    NUMERIC_COLUMNS,
    TEST_FRACTION,
    CategoryVocabulary,
    load_encoded_applications,
    build_knn_imputer,
    with_age_bin,
)
from tallyfit.session import run_concurrently, checkpoint_df, create_small_df
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import APPLICANT_CATEGORICAL_COLUMNS

NUM_RUNS = 50

# The hand-picked sets combine core features, extras shared by two sets, and set-specific features.
_CORE_FEATURES = (
    "duration",
    "credit_amount",
    "installment_commitment",
    "age_bin_25-35",
    "age_bin_35-50",
    "age_bin_50-65",
    "checking_status_<0",
    "checking_status_no checking",
    "credit_history_critical/other existing credit",
    "credit_history_delayed previously",
    "credit_history_existing paid",
    "purpose_education",
    "purpose_new car",
    "housing_own",
    "foreign_worker_yes",
)
_EXTRA_FEATURES = (
    "employment",
    "purpose_used car",
    "savings_status_no known savings",
    "personal_status_male single",
    "own_telephone_yes",
)
FEATURE_SETS = (
    (
        *_CORE_FEATURES,
        *_EXTRA_FEATURES,
        "existing_credits",
        "age_bin_65+",
        "credit_history_no credits/all paid",
        "savings_status_>=1000",
        "property_magnitude_real estate",
        "other_payment_plans_none",
    ),
    (*_CORE_FEATURES, "age_bin_65+", "savings_status_<100"),
    (
        *_CORE_FEATURES,
        *_EXTRA_FEATURES,
        "purpose_furniture/equipment",
        "purpose_radio/tv",
        "job_skilled",
        "job_unemp/unskilled non res",
        "job_unskilled resident",
    ),
    MODEL_FEATURES,
)


def _fit_vocabularies(
    df: DataFrame, num_runs: int, required_features: Collection[str]
) -> list[CategoryVocabulary]:
    """Fit a category vocabulary on the training rows of each run."""
    train_counts_sql = ", ".join(
        f"count_if(getbit(held_out, {run}) = 0)" for run in range(num_runs)
    )
    counts_per_run = expr(f"array({train_counts_sql}) AS per_run")
    summaries_df = (
        level_counts(df, APPLICANT_CATEGORICAL_COLUMNS, ["held_out"], [counts_per_run])
        .selectExpr("column_name", "level_name", "posexplode(per_run) AS (run, n)")
        .filter("n > 0")
        .groupBy("run", "column_name")
        .agg(*level_summary_aggregates(required_features))
    )
    run_summaries = [
        dict.fromkeys(APPLICANT_CATEGORICAL_COLUMNS, LevelSummary())
        for _ in range(num_runs)
    ]
    for run, name, *summary in summaries_df.collect():
        run_summaries[run][name] = LevelSummary(*summary)
    return list(map(CategoryVocabulary, run_summaries))


def _compute_column_means(df: DataFrame, num_runs: int) -> np.ndarray:
    """Return each numeric column's mean over each run's training rows, or 0 if all are missing."""

    def compute_sums_and_counts(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch["numbers"]).T
        train_mask = 1.0 - (
            batch["held_out"].to_numpy()[:, None] >> np.arange(num_runs) & 1
        )
        return np.array([np.nan_to_num(values), ~np.isnan(values)]) @ train_mask

    vectors_df = df.selectExpr("held_out", f"{array_sql(NUMERIC_COLUMNS)} AS numbers")
    totals = aggregate_batches(vectors_df, compute_sums_and_counts)
    return (
        np.zeros((len(NUMERIC_COLUMNS), num_runs))
        if totals is None
        else totals[0] / np.maximum(totals[1], 1)
    )


def _compute_neighbour_means(df: DataFrame, num_runs: int, width: int) -> DataFrame:
    """Return the neighbours' column means as the array ``near``, per incomplete row and ``run``.

    A run's nearest training rows are found by searching all rows for ``width`` neighbours and
    filtering out those the run holds out. If that leaves too few for any missing value, the search
    is retried with twice the width.
    """
    donors = Lookup(
        df.selectExpr(f"{KEY} AS neighbour_id", "held_out"), ["neighbour_id"]
    )
    usable_sql = f"slice(filter(found, near -> getbit(near.held_out, run) = 0).value, 1, {NUM_NEIGHBOURS})"
    cell_means_df = checkpoint_df(
        donors.attach(checkpoint_df(build_knn_imputer(df, width).neighbours(df, KEY)))
        .groupBy("id", "need")
        .agg(expr("sort_array(collect_list(struct(place, held_out, value))) AS found"))
        .selectExpr("*", f"explode(sequence(0, {num_runs - 1})) AS run")
        .withColumn("usable", expr(usable_sql))
        .selectExpr(
            "need",
            f"id AS {KEY}",
            "run",
            "try_divide(aggregate(usable, 0D, (total, x) -> total + x), size(usable)) AS mean",
            f"size(found) = {width} AND size(usable) < {NUM_NEIGHBOURS} AS too_few",
        )
    )
    if cell_means_df.filter("too_few").count():
        return _compute_neighbour_means(df, num_runs, 2 * width)
    means_sql = ", ".join(
        f"max(IF(need = {i}, mean, NULL))" for i in range(len(NUMERIC_COLUMNS))
    )
    return cell_means_df.groupBy(KEY, "run").agg(expr(f"array({means_sql}) AS near"))


def prepare_for_runs(
    applications: DataFrame,
    splits: Sequence[Split],
    required_features: Collection[str],
    width: int = 4 * NUM_NEIGHBOURS,
) -> tuple[DataFrame, list[CategoryVocabulary]]:
    """Return the distinct preprocessed variants of each application, and each run's vocabulary.

    The ``fitted`` and ``assessed`` bitmasks mark the runs in which a variant is in the training set
    and the test set, respectively. The vocabularies list the ``required_features``.
    """
    spark = applications.sparkSession
    num_runs = len(splits)
    held_out_df = held_out_rows(applications.select(KEY, LABEL), splits)
    bitmasks_df = held_out_df.groupBy(KEY).agg(
        expr("bit_or(shiftleft(1L, run)) AS held_out")
    )
    df = checkpoint_df(
        shuffle_join(applications, bitmasks_df, [KEY], "left").fillna({"held_out": 0})
    )
    vocabularies, column_means, neighbour_means_df = run_concurrently(
        spark,
        lambda: _fit_vocabularies(df, num_runs, required_features),
        lambda: _compute_column_means(df, num_runs),
        lambda: _compute_neighbour_means(df, num_runs, width),
    )
    modes = {
        name: [v.modes[name] for v in vocabularies]
        for name in APPLICANT_CATEGORICAL_COLUMNS
    }
    shared_modes = {
        name: run_modes[0]
        for name, run_modes in modes.items()
        if len(set(run_modes)) == 1
    }
    run_dependent_columns = [
        *NUMERIC_COLUMNS,
        *(name for name in modes if name not in shared_modes),
    ]
    has_null_sql = " OR ".join(f"{name} IS NULL" for name in run_dependent_columns)
    fill_exprs = {
        name: f"coalesce({name}, {element_at_sql(modes[name], 'run')})"
        for name in modes.keys() - shared_modes
    }
    for i, name in enumerate(NUMERIC_COLUMNS):
        fill_exprs[name] = (
            f"coalesce({name}, near[{i}], {element_at_sql(column_means[i], 'run')})"
        )
    df = Imputer(shared_modes).apply(df)
    per_run_df = df.filter(has_null_sql).selectExpr(
        "*", f"explode(sequence(0, {num_runs - 1})) AS run"
    )
    variants_df = (
        derive_columns(
            shuffle_join(per_run_df, neighbour_means_df, [KEY, "run"], "left"),
            fill_exprs,
        )
        .groupBy(df.columns)
        .agg(expr("bit_or(shiftleft(1L, run)) AS runs"))
    )
    complete_df = df.filter(f"NOT ({has_null_sql})").selectExpr(
        "*", f"{2**num_runs - 1}L AS runs"
    )
    prepared_df = with_age_bin(complete_df.union(variants_df)).selectExpr(
        "* EXCEPT (runs, held_out)",
        "runs & ~held_out AS fitted",
        "runs & held_out AS assessed",
    )
    return checkpoint_df(prepared_df), vocabularies


def evaluate_feature_sets(
    applications: DataFrame,
    splits: Sequence[Split],
    feature_sets: Sequence[Sequence[str]],
) -> list[list[ConfusionCounts]]:
    """Return test confusion counts per split and feature set, using balanced, cost-weighted classes."""
    batches = batched(splits, MAX_SAMPLES)
    return [
        row
        for batch in batches
        for row in _evaluate_split_batch(applications, batch, feature_sets)
    ]


def _evaluate_split_batch(
    applications: DataFrame,
    splits: Sequence[Split],
    feature_sets: Sequence[Sequence[str]],
) -> list[list[ConfusionCounts]]:
    required = {name for names in feature_sets for name in names}
    prepared_df, vocabularies = prepare_for_runs(applications, splits, required)
    features_by_run = [vocabulary.features() for vocabulary in vocabularies]
    features = {
        name: sql
        for run_features in features_by_run
        for name, sql in run_features.items()
        if name in required
    }
    samples = TrainingSamples(len(splits), "fitted", "assessed")
    with logistic_trainer(prepared_df, features, LABEL, samples) as trainer:
        initial_fits = []
        for run, run_features in enumerate(features_by_run):
            objective = trainer.objective(run, balanced=True, cost=BAD_LOAN_COST)
            initial_fits += [
                LogisticFit.from_zero(
                    objective, [name for name in names if name in run_features]
                )
                for names in feature_sets
            ]
        # The runs share most of their rows, so warm-start all of them from the first run's fits.
        first_run_fits = trainer.refine(initial_fits[: len(feature_sets)])
        warm_starts = {fit.features: fit for fit in first_run_fits}
        initial_fits = [
            replace(
                warm_starts.get(fit.features, fit),
                objective=fit.objective,
                converged=False,
            )
            for fit in initial_fits
        ]
        results = trainer.confusions(trainer.refine(initial_fits), DECISION_THRESHOLD)
    return [
        results[i : i + len(feature_sets)]
        for i in range(0, len(results), len(feature_sets))
    ]


@job
def credit_repeated_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare four hand-picked feature sets on 50 stratified holdout splits."""
    applications = load_encoded_applications(spark, data_dir)
    splits = repeated_holdouts(
        applications, KEY, TEST_FRACTION, range(1, NUM_RUNS + 1), strata=LABEL
    )
    results = evaluate_feature_sets(applications, splits, FEATURE_SETS)
    with publish(spark, output_dir) as run:
        for set_no, counts_by_run in enumerate(zip(*results, strict=True), 1):
            metric_stats = summarise_metrics(
                [counts.summary() for counts in counts_by_run]
            )
            run.report(f"feature_set_{set_no}", metric_stats)
    return create_small_df(
        spark,
        [
            (run_no, set_no, sum(counts), *counts, counts.f1, counts.macro_f1)
            for run_no, counts_by_set in enumerate(results, 1)
            for set_no, counts in enumerate(counts_by_set, 1)
        ],
        "run_no int, feature_set int, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint,"
        " f1 double, macro_f1 double",
    )
