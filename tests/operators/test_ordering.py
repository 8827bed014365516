"""Tests for ranks, quantiles, joins and splits on groups that span many partitions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, count, desc, expr, spark_partition_id

from tallyfit.operators import joins, ranking, relational, splits
from tallyfit.operators.profile import box_stats, group_stats
from tallyfit.operators.quantiles import quantiles
from tests.brute_force import assert_close, assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    """Return skewed data: about half the rows share a group and about half share a value."""
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "id": rng.permutation(1000) + 2**40,
            "g": rng.choice(["hot"] * 4 + ["a", "b", "c", None], 1000),
            "x": np.where(rng.random(1000) < 0.5, 7.0, rng.normal(size=1000).round(2)),
        }
    )


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows)


@pytest.fixture(params=[10, 10_000], ids=["sliced", "windowed"])
def either_plan(request, monkeypatch):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", request.param)


@pytest.mark.usefixtures("either_plan")
def test_grouped_row_numbers_and_cumulative_shares(table, rows):
    ranked_df = ranking.with_row_numbers(table, [desc("x"), "id"], ["g"])
    actual = ranking.with_cumulative_share(ranked_df, ["place"], "x", ["g"]).toPandas()
    expected = rows.sort_values(["x", "id"], ascending=[False, True])
    groups = expected.groupby("g", dropna=False).x
    total = groups.transform("sum")
    columns = {"place": groups.cumcount() + 1, "share": expected.x / total}
    assert_same_rows(
        actual, expected.assign(**columns, cumulative_share=groups.cumsum() / total)
    )


@pytest.mark.usefixtures("either_plan")
def test_group_stats_match_pandas(table, rows):
    actual = group_stats(table, "x", ["g"]).toPandas().set_index("g").sort_index()
    stat_cols = [
        "n",
        "mean_value",
        "std_sample",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
    ]
    assert_close(actual[stat_cols], rows.groupby("g").x.describe())
    assert set(actual.mode_value) == {7.0}


@pytest.mark.usefixtures("either_plan")
def test_dense_rank_ties_values_within_tolerance(table, rows):
    noisy_df = table.withColumn("x", expr("nullif(x, 0) + id % 3 * 1e-10"))
    actual = ranking.with_dense_rank(noisy_df, "x", "id", ["g"], absolute=1e-9).select(
        "id", "rank"
    )
    expected = (
        rows.x.replace(0, np.nan)
        .groupby(rows.g, dropna=False)
        .rank("dense", ascending=False)
    )
    assert_close(
        actual.toPandas().sort_values("id")["rank"], expected[rows.id.argsort()]
    )


def test_global_lag_slice_and_quantiles(table, rows):
    ordered = rows.sort_values("id", ignore_index=True)
    lagged = ranking.with_previous(table, ["id"], "x").toPandas()
    assert_same_rows(lagged, ordered.assign(previous=ordered.x.shift()))
    sliced_df = relational.slice_rows(table, {"id": True}, 120, 700)
    assert_same_rows(sliced_df.toPandas(), ordered[120:700])
    quantile_row = quantiles(table, "x", {"least": 0, "some": 0.123, "most": 1}).first()
    assert_close(list(quantile_row), [len(rows), *rows.x.quantile([0, 0.123, 1])])


def test_head_and_tail_sort_nulls_last(table, rows):
    order = {"g": False, "id": True}
    expected = rows.sort_values(["g", "id"], ascending=[False, True], ignore_index=True)
    assert list(relational.head(table, order, 3).toPandas().id) == list(expected.id[:3])
    assert list(relational.tail(table, order, 3).toPandas().id) == list(
        expected.id[-3:]
    )


def test_group_stats_for_constant_single_row_and_all_missing_groups(spark):
    rows = [("same", 0.1)] * 3 + [("one", 2.0), ("none", math.nan), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    actual = group_stats(df, "x", ["g"])
    assert sorted(
        actual.select("g", "n_rows", "n", "std_sample", "q2", "mode_value").collect()
    ) == [
        ("none", 2, 0, None, None, None),
        ("one", 1, 1, None, 2.0, 2.0),
        ("same", 3, 3, 0.0, 0.1, 0.1),
    ]


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    df = spark.createDataFrame(
        [(1, x) for x in (0.0, 10.0, 10.0, 10.0)], "g int, x double"
    )
    assert box_stats(df, "x", ["g"]).collect() == [(1, 4, 7.5, 10, 10, 7.5, 10, 1, 0)]


def test_large_lookup_join_salts_hot_keys(spark, table, rows, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    labels = pd.DataFrame(
        {"g": ["hot", "a", "unused", None], "label": [1.0, 2.0, 3.0, 4.0]}
    )
    joined_df = joins.lookup_join(table, spark.createDataFrame(labels), ["g"])
    actual = joined_df.select(
        *rows.columns, "label", spark_partition_id().alias("task")
    ).toPandas()
    assert actual[actual.g == "hot"].task.nunique() > 2
    assert_same_rows(
        actual.drop(columns="task"), rows.merge(labels.dropna(), how="left")
    )


def test_one_to_one_join_rejects_missing_or_duplicate_keys(table):
    left_df = table.select("id", "g")
    right_df = table.select("id", "x")
    assert joins.join_one_to_one(left_df, right_df, "id").exceptAll(table).isEmpty()
    for invalid_df in (right_df.where("x != 7"), right_df.union(right_df.limit(1))):
        with pytest.raises(ValueError, match="exactly once"):
            joins.join_one_to_one(left_df, invalid_df, "id")


def test_stratified_splits_are_exact_regardless_of_partitioning(table):
    split = splits.holdout(table, "id", 0.07, folds=7, strata="g")
    assert split == splits.holdout(
        table.repartition(3), "id", 0.07, folds=7, strata="g"
    )
    actual = table.select("g", split.side, split.fold).toPandas().fillna({"g": "null"})
    test_counts = actual[actual.side == "test"].g.value_counts()
    assert test_counts.sum() == split.n_test == 70
    assert ((test_counts - 0.07 * actual.g.value_counts()).abs() < 1).all()
    fold_sizes = pd.crosstab(actual.fold, actual.g, margins=True).drop("All")
    assert (fold_sizes.max() - fold_sizes.min() <= 1).all()


def test_multi_pass_kfold_matches_default_split(spark, monkeypatch):
    keys_df = spark.range(30_001)
    default_split = splits.kfold(keys_df, "id", 3)
    monkeypatch.setattr(splits, "_LISTED_DRAWS", 1)
    assert splits.kfold(keys_df, "id", 3) == default_split
    folds = (
        keys_df.groupBy(default_split.fold)
        .agg(count("*"), avg("id"))
        .orderBy("fold")
        .collect()
    )
    assert [n for _, n, _ in folds] == [10_001, 10_000, 10_000]
    assert all(abs(mean - 15_000) < 300 for *_, mean in folds)


def test_repeated_holdouts_are_independent(spark):
    keys_df = spark.range(5_000)
    holdouts = splits.repeated_holdouts(
        keys_df, "id", 0.5, [1, 2, 3], max_test_rows=1_000
    )
    ids_by_run = (
        splits.held_out_rows(keys_df, holdouts).toPandas().groupby("run").id.agg(set)
    )
    assert [len(ids) for ids in ids_by_run] == [1_000] * 3
    assert ids_by_run[1] == set(holdouts[1].test(keys_df).toPandas().id)
    assert all(
        150 < len(ids_by_run[a] & ids_by_run[b]) < 250
        for a, b in [(0, 1), (0, 2), (1, 2)]
    )


def test_holdout_handles_tiny_tables_and_rejects_duplicate_keys(spark):
    assert splits.holdout(spark.range(0), "id", 0.2, folds=5).n_train == 0
    assert splits.holdout(spark.range(1), "id", 0.2, folds=5).n_test == 1
    with pytest.raises(ValueError, match="unique keys"):
        splits.holdout(spark.range(5_000).selectExpr("0L AS id"), "id", 0.2)


def test_sequential_folds_assign_remainder_to_first_folds(spark):
    keys_df = spark.range(0, 70, 10)
    folds = keys_df.selectExpr(splits.sequential_folds_sql(keys_df, "id", 3)).collect()
    assert [fold for (fold,) in folds] == [0, 0, 0, 1, 1, 2, 2]
