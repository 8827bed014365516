"""Evaluation metrics: regression errors, confusion counts, ROC curves and clustering agreement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, lit

from tallyfit.functions.columns import all_finite, column, quoted
from tallyfit.operators.joins import lookup_join
from tallyfit.operators.quantiles import quantile_from_ecdf
from tallyfit.operators.ranking import ecdf, with_running_totals

CLASSIFICATION_METRICS = (
    "precision_score",
    "recall_score",
    "f1",
    "macro_f1",
    "accuracy",
)


def _share(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


class ConfusionCounts(NamedTuple):
    """Confusion counts with class 1 as the positive class. Metrics with a zero denominator are 0."""

    tp: int = 0
    fp: int = 0
    fn: int = 0
    tn: int = 0

    @property
    def precision_score(self) -> float:
        """The fraction of predicted positives that are actually positive."""
        return _share(self.tp, self.tp + self.fp)

    @property
    def recall_score(self) -> float:
        """The fraction of actual positives that are predicted positive."""
        return _share(self.tp, self.tp + self.fn)

    @property
    def f1(self) -> float:
        """The harmonic mean of precision and recall."""
        return _share(2 * self.tp, 2 * self.tp + self.fp + self.fn)

    @property
    def macro_f1(self) -> float:
        """The unweighted mean of the F1 scores of both classes."""
        return (self.f1 + ConfusionCounts(*reversed(self)).f1) / 2

    @property
    def accuracy(self) -> float:
        """The fraction of predictions that are correct."""
        return _share(self.tp + self.tn, sum(self))

    def summary(self) -> dict[str, float]:
        """Return the counts and all metrics as a dict for reporting."""
        return self._asdict() | {
            name: getattr(self, name) for name in CLASSIFICATION_METRICS
        }


def mean_metric(confusions: Sequence[ConfusionCounts], metric: str) -> float:
    """Return the unweighted mean of one of :data:`CLASSIFICATION_METRICS` across folds or runs."""
    return fmean(getattr(confusion, metric) for confusion in confusions)


def summarise_metrics(
    runs: Sequence[Mapping[str, float]],
) -> dict[str, dict[str, float]]:
    """Return the mean and population standard deviation of each metric across folds or runs."""
    values_by_metric = {name: [run[name] for run in runs] for name in runs[0]}
    return {
        name: {"mean": np.mean(values), "std": np.std(values)}
        for name, values in values_by_metric.items()
    }


def confusion_counts(
    df: DataFrame,
    actual_col: str,
    probability_col: str,
    by: Sequence[str] = (),
    cutoff: float = 0.5,
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, predicting class 1 above ``cutoff``."""
    is_positive = column(actual_col) == 1
    is_predicted_positive = column(probability_col) > cutoff
    return df.groupBy(*map(column, by)).agg(
        count_if(is_predicted_positive & is_positive).alias("tp"),
        count_if(is_predicted_positive & ~is_positive).alias("fp"),
        count_if(~is_predicted_positive & is_positive).alias("fn"),
        count_if(~is_predicted_positive & ~is_positive).alias("tn"),
    )


def overall_confusion(
    df: DataFrame, actual_col: str, probability_col: str, cutoff: float = 0.5
) -> ConfusionCounts:
    """Return the confusion counts for the whole DataFrame."""
    return ConfusionCounts(
        *confusion_counts(df, actual_col, probability_col, cutoff=cutoff).collect()[0]
    )


def regression_metrics(
    df: DataFrame, actual_col: str, predicted_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute errors per group over rows where both values are finite. ``r2`` is ``1 - SSE/SST``."""
    y_true = f"double({quoted(actual_col)})"
    y_pred = quoted(predicted_col)
    mse = f"avg(pow({y_true} - {y_pred}, 2))"
    return (
        df.filter(all_finite(actual_col, predicted_col))
        .groupBy(*map(column, by))
        .agg(
            expr("count(*) AS n"),
            expr(f"{mse} AS mse"),
            expr(f"sqrt({mse}) AS rmse"),
            expr(f"avg(abs({y_true} - {y_pred})) AS mae"),
            expr(
                f"IF(min({y_true}) < max({y_true}), 1 - try_divide({mse}, var_pop({y_true})), NULL) AS r2"
            ),
            expr(f"avg({y_true}) AS mean_actual"),
            expr(f"avg({y_pred}) AS mean_predicted"),
        )
    )


def percent_errors(
    df: DataFrame,
    actual_col: str,
    predicted_col: str,
    tolerances: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact median absolute percentage error and the fraction within each tolerance.

    Only rows with a positive actual value are included.
    """
    y_true = quoted(actual_col)
    errors = df.filter(f"{y_true} > 0").selectExpr(
        *map(quoted, by),
        f"100 * abs({y_true} - {quoted(predicted_col)}) / {y_true} AS pct_error",
    )
    within_exprs = (
        f"sum(IF(pct_error <= {pct}, n, 0)) / sum(n) AS within_{pct}"
        for pct in tolerances
    )
    return (
        ecdf(errors, "pct_error", by)
        .groupBy(*map(column, by))
        .agg(
            quantile_from_ecdf("pct_error", 0.5).alias("median_pct_error"),
            *map(expr, within_exprs),
        )
    )


def _roc_steps(
    df: DataFrame, actual_col: str, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute cumulative counts of both classes at each distinct score, in descending order."""
    counts = (
        df.filter(all_finite(score_col))
        .groupBy(*map(column, by), column(score_col).alias("threshold"))
        .agg(
            count_if(column(actual_col) == 1).alias("positives"),
            count_if(column(actual_col) == 0).alias("negatives"),
            lit(1).alias("points"),
        )
        .filter("positives + negatives > 0")
    )
    steps = with_running_totals(
        counts, [desc("threshold")], ["positives", "negatives", "points"], by
    )
    return steps.filter("positives_total > 0 AND negatives_total > 0")


def _area_under_curve(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    trapezoid_area = "negatives / negatives_total * (positives_up_to - positives / 2) / positives_total"
    return steps.groupBy(*map(column, by)).agg(expr(f"sum({trapezoid_area}) AS auc"))


def roc_auc(
    df: DataFrame, actual_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC for each group that has both classes. Ties count as one half."""
    return _area_under_curve(_roc_steps(df, actual_col, score_col, by), by)


def roc_curves(
    df: DataFrame, actual_col: str, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Return all ROC points, starting at (0, 0), and the AUC of each group that has both classes."""
    steps = _roc_steps(df, actual_col, score_col, by)
    keys = list(map(quoted, by))
    point = """struct(points_up_to AS point_no, double(threshold) AS threshold,
        negatives_up_to / negatives_total AS fpr, positives_up_to / positives_total AS tpr)"""
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    points = steps.selectExpr(
        *keys, f"inline(IF(points_up_to = 1, array({origin}, {point}), array({point})))"
    )
    return lookup_join(points, _area_under_curve(steps, by), by)


def confusion_matrix(df: DataFrame, actual_col: str, predicted_col: str) -> DataFrame:
    """Count rows as ``n`` per ``actual`` and ``predicted`` class, skipping null actual classes."""
    return (
        df.filter(column(actual_col).isNotNull())
        .groupBy(
            column(actual_col).alias("actual"), column(predicted_col).alias("predicted")
        )
        .agg(count("*").alias("n"))
    )


def classification_report(matrix: DataFrame) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 from a :func:`confusion_matrix`."""
    metric_names = ("precision_score", "recall_score", "f1")
    marginals_sql = """inline(array(
        struct(actual AS class, n AS support, 0L AS claimed, IF(actual = predicted, n, 0) AS hits),
        struct(predicted AS class, 0L AS support, n AS claimed, 0L AS hits)))"""
    per_class = (
        matrix.selectExpr(marginals_sql)
        .groupBy("class")
        .agg(*(F.sum(name).alias(name) for name in ("support", "claimed", "hits")))
        .selectExpr(
            "'class' AS row_kind",
            "string(class) AS class_name",
            "support",
            "nvl(try_divide(hits, claimed), 0) AS precision_score",
            "nvl(try_divide(hits, support), 0) AS recall_score",
            "2 * hits / (claimed + support) AS f1",
        )
    )
    average_templates = {
        "macro": "avg({})",
        "weighted": "try_divide(sum({} * support), sum(support))",
        "accuracy": "try_divide(sum(recall_score * support), sum(support))",
    }
    summaries = ", ".join(
        f"struct('{kind}', 'all', nvl(sum(support), 0), "
        + ", ".join(f"nvl({template.format(name)}, 0)" for name in metric_names)
        + ")"
        for kind, template in average_templates.items()
    )
    totals = per_class.selectExpr(f"array({summaries}) AS totals").selectExpr(
        "inline(totals)"
    )
    return per_class.union(totals)


def clustering_agreement(
    df: DataFrame, col_a: str, col_b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Measure agreement between two clusterings of the same rows, skipping rows null in either.

    Returns the row count ``n``, the cluster counts ``n_a`` and ``n_b``, the mutual information
    normalised by mean entropy ``nmi``, and the adjusted Rand index ``ari``. Row pairs are counted
    from the contingency table and never materialised.
    """
    keys = list(map(column, by))
    contingency_df = (
        df.filter(column(col_a).isNotNull() & column(col_b).isNotNull())
        .groupBy(*keys, column(col_a).alias("_a"), column(col_b).alias("_b"))
        .count()
    )
    sizes = contingency_df.groupingSets(
        [[*keys, "_a", "_b"], [*keys, "_a"], [*keys, "_b"]], *keys, "_a", "_b"
    ).agg(F.sum("count").alias("size"))
    level_filters = {
        "a": "_b IS NULL",
        "b": "_a IS NULL",
        "ab": "_a IS NOT NULL AND _b IS NOT NULL",
    }
    aggregates = {
        "n": "count(*)",
        "pairs": "sum(double(size) * (size - 1) / 2)",
        "log": "sum(size * ln(size))",
    }
    totals = sizes.groupBy(*keys).agg(
        expr("nvl(sum(size) FILTER (WHERE _b IS NULL), 0) AS n"),
        *(
            expr(f"{sql} FILTER (WHERE {condition}) AS {name}_{level}")
            for level, condition in level_filters.items()
            for name, sql in aggregates.items()
        ),
    )
    is_identical = "n > 0 AND n_a = n_ab AND n_b = n_ab"
    mutual_info = "greatest(ln(n) + (log_ab - log_a - log_b) / n, 0)"
    mean_entropy = "ln(n) - (log_a + log_b) / 2 / n"
    expected_pairs = "try_divide(pairs_a * pairs_b, double(n) * (n - 1) / 2)"
    adjusted_rand = f"try_divide(pairs_ab - {expected_pairs}, (pairs_a + pairs_b) / 2 - {expected_pairs})"
    return totals.selectExpr(
        *map(quoted, by),
        "n",
        "n_a",
        "n_b",
        f"IF({is_identical}, 1, try_divide({mutual_info}, {mean_entropy})) AS nmi",
        f"IF({is_identical}, 1, {adjusted_rand}) AS ari",
    )
