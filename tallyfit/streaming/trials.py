"""Streaming running totals per A/B test arm, so a significance test can be run at any time.

Rerunning the job with the same ``output_dir`` resumes from its checkpoint. No watermark is set,
because late visits must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first

from tallyfit.functions.columns import finite
from tallyfit.functions.parsing import to_utc_date
from tallyfit.operators.experiments import filter_to_arms
from tallyfit.plans import job
from tallyfit.sources.outputs import new_scratch_location
from tallyfit.sources.tables import TRIAL_VISITS
from tallyfit.streaming.arrivals import deduplicate_stream
from tallyfit.streaming.sink import StreamTable, run_stream

_DAILY_KEY = ("trial_id", "arm", "visit_day")
_COUNT_COLUMNS = ("n_visits", "n_answered", "n_converted", "n_spends")
# Spend is stored as its mean and its sum of squared deviations (`scatter`). Partial aggregates are
# shifted by one of their means (`pivot`) before merging, because raw sums of squares would suffer
# catastrophic cancellation.
_SHIFTED_MOMENT_EXPRS = (
    "n_spends * (mean - pivot) AS excess",
    "scatter + n_spends * pow(mean - pivot, 2) AS squares",
)
_MERGED_MOMENT_EXPRS = (
    "pivot + try_divide(excess, n_spends) AS mean",
    "greatest(squares - try_divide(excess * excess, n_spends), 0) AS scatter",
)


def _aggregate_daily_totals(visits: DataFrame) -> DataFrame:
    return visits.groupBy(*_DAILY_KEY).agg(
        expr("count(*) AS n_visits"),
        expr("count(converted) AS n_answered"),
        expr("count_if(converted) AS n_converted"),
        expr("count(spend) AS n_spends"),
        expr("IF(min(spend) = max(spend), min(spend), avg(spend)) AS mean"),
        expr(
            "IF(min(spend) = max(spend), 0, var_pop(spend) * count(spend)) AS scatter"
        ),
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return (
        totals.withColumn("pivot", F.min("mean").over(Window.partitionBy(*_DAILY_KEY)))
        .selectExpr("*", *_SHIFTED_MOMENT_EXPRS)
        .groupBy(*_DAILY_KEY, "pivot")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*_COUNT_COLUMNS, "excess", "squares")
            )
        )
        .selectExpr(*_DAILY_KEY, *_COUNT_COLUMNS, *_MERGED_MOMENT_EXPRS)
    )


def get_totals_table(spark: SparkSession, output_dir: str) -> StreamTable:
    """Return the table of daily totals maintained by :func:`trial_stream_monitor`."""
    count_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = f"trial_id bigint, arm string, visit_day date, {count_schema}, mean double, scatter double"
    return StreamTable(spark, f"{output_dir}/daily_totals", schema, _merge_totals)


def compute_running_totals(totals: DataFrame) -> DataFrame:
    """Return each arm's daily visit count along with its cumulative totals up to that day.

    Each window partition holds only one row per day.
    """
    arm_window = Window.partitionBy("trial_id", "arm")
    cumulative_columns = (*_COUNT_COLUMNS[1:], "excess", "squares")
    return (
        totals.withColumn(
            "pivot",
            first("mean", ignorenulls=True).over(arm_window.orderBy("visit_day")),
        )
        .selectExpr("*", *_SHIFTED_MOMENT_EXPRS)
        .withColumns(
            {
                name: F.sum(name).over(arm_window.orderBy("visit_day"))
                for name in cumulative_columns
            }
        )
        .selectExpr(*_DAILY_KEY, *_COUNT_COLUMNS, *_MERGED_MOMENT_EXPRS)
        .selectExpr(
            *_DAILY_KEY,
            *_COUNT_COLUMNS,
            "mean AS mean_spend",
            "IF(n_spends > 1, sqrt(scatter / (n_spends - 1)), NULL) AS std_spend",
        )
    )


@job
def trial_stream_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily and running totals per arm from deduplicated visits, by event date."""
    output_dir = output_dir or new_scratch_location(spark)
    table = get_totals_table(spark, output_dir)
    visits = (
        filter_to_arms(TRIAL_VISITS.stream(spark, data_dir, files_per_batch), "arm")
        .dropna(subset="visited_at")
        .withColumns({"visit_day": to_utc_date("visited_at"), "spend": finite("spend")})
        .select("visit_id", *_DAILY_KEY, "spend", "converted")
    )

    def accumulate_totals(batch_df: DataFrame, batch_id: int) -> None:
        table.add(_aggregate_daily_totals(batch_df), batch_id)

    run_stream(
        deduplicate_stream(visits, "visit_id"), output_dir, accumulate_totals, interval
    )
    return compute_running_totals(table.read())
