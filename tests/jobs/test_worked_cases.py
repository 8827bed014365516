"""Test report jobs on small inputs with hand-computed expected results."""

import math

import pytest

from tallyfit.plans.accounts.revenue import unit_revenue_share
from tallyfit.plans.credit.exploration import credit_standing_crosstab
from tallyfit.plans.listings.profile import neighbourhood_scorecard
from tallyfit.sources.tables import (
    CREDIT_APPLICATIONS,
    LISTINGS,
    UNIT_LEDGER,
    to_ddl_schema,
)


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(job, table, columns: str, rows: list[tuple]) -> list[tuple]:
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        input_df = spark.createDataFrame(records, to_ddl_schema(table.columns))
        input_df.write.parquet(f"{tmp_path}/{table.name}.parquet")
        return job(spark, str(tmp_path)).collect()

    return run_job


def test_revenue_share_ties_on_rounded_revenue_and_accumulates_per_row(result_of):
    rows = [(3, 25.001), (2, 24.999), (1, 70.0), (1, -10.0), (4, -10.0), (5, math.nan)]
    actual = sorted(result_of(unit_revenue_share, UNIT_LEDGER, "unit_id revenue", rows))
    assert [row.place for row in actual] == [1, 2, 3, 4]
    assert [row.cumulative_share for row in actual] == pytest.approx(
        [0.6, 0.84999, 1.1, 1]
    )


def test_revenue_share_is_null_when_grand_total_is_zero(result_of):
    actual = result_of(
        unit_revenue_share, UNIT_LEDGER, "unit_id revenue", [(1, -5.0), (2, 5.0)]
    )
    assert sorted(actual) == [(1, -5, 2, None, None), (2, 5, 1, None, None)]


def test_scorecard_skips_null_ranks_and_breaks_ties_by_name(result_of):
    rows = [
        (1, "a", 100.0, 90.0, 1),
        (1, "a", 100.0, 90.0, 1),
        (2, "B", 100.0 + 1e-10, 80.0, 5),
        (3, "c", 50.0, math.inf, None),
        (4, "A", None, None, None),
        (5, None, 999.0, 99.0, 9),
    ]
    columns = "listing_id neighbourhood price review_scores_rating number_of_reviews"
    actual = result_of(neighbourhood_scorecard, LISTINGS, columns, rows)
    assert {row[0]: (row[1], *row[5:]) for row in actual} == {
        "B": (1, 1, 2, 1, 4 / 3, 1),
        "a": (1, 1, 1, 2, 4 / 3, 2),
        "c": (1, 2, None, None, 2, 3),
        "A": (1, None, None, None, None, 4),
    }


def test_crosstab_counts_unrecognized_and_null_statuses(result_of):
    rows = [
        ("low", "<0"),
        ("low", "<0"),
        ("low", "<0 "),
        ("low", None),
        (None, ">=200"),
    ]
    columns = "savings_status checking_status"
    actual = result_of(credit_standing_crosstab, CREDIT_APPLICATIONS, columns, rows)
    assert set(actual) == {("low", 0, 2, 0, 0, 1, 1), (None, 0, 0, 0, 1, 0, 0)}
