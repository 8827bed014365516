"""Revenue and risk metrics for finance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tallyfit.functions.columns import all_finite
from tallyfit.operators.joins import lookup_join
from tallyfit.operators.profile import group_summary
from tallyfit.operators.ranking import with_row_numbers, with_cumulative_share
from tallyfit.operators.relational import run_sql
from tallyfit.operators.scenarios import simulate_profit_scenarios
from tallyfit.plans import job
from tallyfit.sources.tables import LINEITEM, UNIT_LEDGER

NUM_SCENARIOS = 500
# Fraction of the list price that remains after the discount.
NET_SHARE = 0.85

VENDOR_OFFERS_SQL = """
SELECT vendor_id, price, quantity, price * :net_share * quantity AS total_revenue
FROM stock
WHERE vendor_id IS NOT NULL AND (:all_vendors OR array_contains(:vendors, vendor_id))
GROUP BY vendor_id, price, quantity
"""
# Each vendor is represented by its lowest offer. Spark applies the rank limit before the shuffle,
# so each task emits only one offer per vendor.
LOWEST_OFFERS_SQL = """
SELECT vendor_id, struct(price, quantity) AS lowest
FROM (SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY price, quantity) AS n FROM stock)
WHERE n = 1
"""


@job
def vendor_revenue_sql(
    spark: SparkSession, data_dir: str, vendors: Sequence[int] | None = None
) -> DataFrame:
    """Compute the discounted revenue of each distinct offer, optionally filtered by vendor."""
    column_mapping = {
        "l_suppkey": "vendor_id",
        "l_extendedprice": "price",
        "l_quantity": "quantity",
    }
    stock_df = LINEITEM.read(spark, data_dir, list(column_mapping)).withColumnsRenamed(
        column_mapping
    )
    offers_df = run_sql(
        VENDOR_OFFERS_SQL,
        {"stock": stock_df},
        all_vendors=vendors is None,
        vendors=array(*map(lit, vendors or [None])),
        net_share=NET_SHARE,
    )
    joined_df = lookup_join(
        offers_df, run_sql(LOWEST_OFFERS_SQL, {"stock": stock_df}), ["vendor_id"]
    )
    is_lowest = "struct(price, quantity) = lowest AS stands_for_vendor"
    return joined_df.selectExpr(*offers_df.columns, is_lowest)


@job
def shipment_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five summary statistics of line item price per return flag in a single pass."""
    line_items_df = LINEITEM.read(spark, data_dir, ["l_returnflag", "l_extendedprice"])
    return group_summary(
        line_items_df.toDF("return_flag", "price"), "price", ["return_flag"]
    )


@job
def unit_loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business unit's profit range and loss risk from its history."""
    ledger_df = UNIT_LEDGER.read(spark, data_dir)
    cost_cols = ["fixed_cost", "variable_cost"]
    risk_df = simulate_profit_scenarios(
        ledger_df, "unit_id", "revenue", cost_cols, NUM_SCENARIOS
    )
    return risk_df.withColumnRenamed("n_periods", "n_months")


@job
def unit_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the business units by total revenue and add their cumulative revenue share.

    Totals are compared after rounding to cents, and ties are broken by ascending unit ID.
    """
    monthly_df = UNIT_LEDGER.read(spark, data_dir, ["unit_id", "revenue"]).filter(
        all_finite("revenue")
    )
    totals_df = monthly_df.groupBy("unit_id").agg(
        F.sum("revenue").alias("total_revenue")
    )
    ranked_df = with_row_numbers(
        totals_df, [F.round("total_revenue", 2).desc(), "unit_id"]
    )
    shares_df = with_cumulative_share(ranked_df, ["place"], "total_revenue")
    return shares_df.withColumnRenamed("share", "revenue_share")
