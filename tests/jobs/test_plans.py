"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyfit.operators import joins
from tallyfit.operators.splits import holdout
from tallyfit.plans.accounts.revenue import shipment_group_stats, unit_loss_risk
from tallyfit.plans.credit.uploads import credit_nearest_applications
from tallyfit.plans.price.log_model import _load_imputed_listings
from tallyfit.plans.price.model import PriceModel, price_feature_impact
from tallyfit.plans.price.preparation import (
    RAW_INPUT_COLUMNS,
    property_groups,
    tidy,
    load_clean_listings,
)
from tallyfit.plans.trials.arms import trial_welch_test
from tallyfit.session import checkpoint_df
from tallyfit.sources.tables import LISTING_FEED, WINE_SAMPLES
from tallyfit.storage import Workspace, store


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_scans_prune_columns_and_push_down_filters(spark, data_dir, plan_of):
    plan = plan_of(trial_welch_test(spark, data_dir))
    assert (
        "ReadSchema: struct<visit_id:bigint,trial_id:bigint,arm:string,spend:double>"
        in plan
    )
    assert "In(arm, [A,B])" in plan


@pytest.mark.parametrize("job", [shipment_group_stats, unit_loss_risk])
def test_only_partial_aggregates_are_shuffled(spark, data_dir, plan_of, job):
    plan = plan_of(job(spark, data_dir))
    assert count_shuffles(plan) == 1 and "partial_count" in plan


def test_clean_listings_support_column_pruning_and_filter_pushdown(
    spark, data_dir, plan_of
):
    plan = plan_of(
        load_clean_listings(spark, data_dir).filter("price > 100").select("listing_id")
    )
    assert "ReadSchema: struct<listing_id:bigint,price:double>" in plan
    assert "GreaterThan(price,100.0)" in plan


def test_log_features_support_column_pruning(spark, data_dir, plan_of):
    df, _ = _load_imputed_listings(spark, data_dir)
    assert "ReadSchema: struct<log_price:double>" in plan_of(df.select("log_price"))


def test_workspace_deletes_only_its_own_tables(spark):
    with Workspace(spark) as workspace:
        temporary_df = workspace.store(spark.range(3))
        retained_df = store(temporary_df)
    exists = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (temporary_df, retained_df)
    ]
    assert exists == [False, True] and retained_df.count() == 3


def test_split_assignment_does_not_shuffle(spark, data_dir, plan_of):
    samples = WINE_SAMPLES.read(spark, data_dir)
    split = holdout(samples, "sample_id", 0.2, folds=5, strata="cultivar")
    assert count_shuffles(plan_of(samples.select("*", split.side, split.fold))) == 0


def test_scoring_with_broadcast_lookups_does_not_shuffle(
    spark, data_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2**20)
    model = PriceModel.fit(
        load_clean_listings(spark, data_dir), property_groups(spark, data_dir)
    )
    plan = plan_of(model.score(LISTING_FEED.read(spark, data_dir, RAW_INPUT_COLUMNS)))
    assert (
        count_shuffles(plan) == 0 and "Python" not in plan and "NestedLoop" not in plan
    )


def test_feature_impact_deduplicates_listings_once(
    spark, data_dir, plan_of, monkeypatch
):
    plans = []

    def tidy_spy(listings, groups):
        plans.append(plan_of(listings))
        return tidy(listings, groups)

    for module in ("preparation", "model"):
        monkeypatch.setattr(f"tallyfit.plans.price.{module}.tidy", tidy_spy)
    price_feature_impact(spark, data_dir)
    training_plan, scoring_plan = plans
    assert "StorageLevel(disk, 1 replicas)" in training_plan
    assert "StorageLevel(disk, 1 replicas)" in scoring_plan
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_neighbour_matches_are_shuffled_and_sorted_once(
    spark, data_dir, plan_of, large_plans
):
    plan = plan_of(credit_nearest_applications(spark, data_dir))
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort)\nInput .*neighbour_id", plan, re.MULTILINE
    )
    assert operators == ["Exchange", "Sort"]


def test_checkpoint_uses_configured_directory(spark, tmp_path, monkeypatch):
    settings = {"spark.checkpoint.dir": f"file://{tmp_path}"}
    monkeypatch.setattr(spark.conf, "get", settings.get)
    assert checkpoint_df(spark.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))
