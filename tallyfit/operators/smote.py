"""SMOTE oversampling for imbalanced binary classes (Chawla et al., 2002)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyfit.functions.columns import (
    Features,
    array_sql,
    normalize_features,
    element_at_sql,
    quoted,
)
from tallyfit.functions.draws import DEFAULT_SEED, hash_sql, uniform
from tallyfit.operators.joins import Lookup, shuffle_join
from tallyfit.operators.neighbours import knn_join
from tallyfit.operators.ranking import with_row_numbers
from tallyfit.operators.relational import select_columns
from tallyfit.operators.scaling import IDENTITY_SCALER, Scaler
from tallyfit.session import (
    run_concurrently,
    checkpoint_df,
    create_small_df,
    compute_num_tasks,
)

_LAPS_PER_ROW = 10_000
_ROWS_PER_TASK = 1_000_000


def smote(
    df: DataFrame,
    id_col: str,
    features: Features,
    label: str,
    scalers: Sequence[Scaler] = (IDENTITY_SCALER,),
    group_sql: str = "0",
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic rows that oversample a 0/1 label's minority class to the majority size.

    Each row is interpolated at a random fraction ``gap`` between a minority base row and one of
    its ``k`` nearest minority neighbours, with distances measured on scaled features. Base rows
    are chosen round-robin in a random order. Features must be finite. No rows are generated for a
    class with fewer than two rows.

    To balance several training sets in one job, such as cross-validation folds, index them with
    ``group_sql`` and pass one scaler per group.

    Returns ``group``, ``synthetic_no``, the label, ``base_id``, ``neighbour_id``, ``gap`` and the
    unscaled features in the array column ``vector``.
    """
    spark = df.sparkSession
    feature_names = list(normalize_features(features))
    vectors_df = df.selectExpr(
        f"int({group_sql}) AS group",
        f"bigint({quoted(id_col)}) AS id",
        f"int({quoted(label)}) AS label",
        f"{array_sql(features)} AS vector",
    )
    counts_df = vectors_df.groupBy("group").agg(
        expr("count_if(label = 0)"), expr("count_if(label = 1)")
    )
    deficits = [
        (
            group,
            int(n_positive < n_negative),
            min(n_negative, n_positive),
            abs(n_negative - n_positive),
        )
        for group, n_negative, n_positive in counts_df.collect()
        if min(n_negative, n_positive) >= 2
    ]
    deficits_df = create_small_df(
        spark, deficits, "group int, label int, have bigint, need bigint"
    )
    minority_df = checkpoint_df(
        vectors_df.join(broadcast(deficits_df), ["group", "label"])
    )
    random_order = [expr(hash_sql("group", "id", seed=f"{seed}/base"))]
    base_df, knn_df = run_concurrently(
        spark,
        lambda: with_row_numbers(minority_df, random_order, ["group"], "turn"),
        lambda: _find_minority_neighbours(minority_df, feature_names, scalers, k),
    )
    neighbour_hash = hash_sql("group", "synthetic_no", seed=f"{seed}/neighbour")
    max_ratio = max(
        (n_needed // n_minority for *_, n_minority, n_needed in deficits), default=0
    )
    n_tasks = compute_num_tasks(
        spark, sum(n_needed for *_, n_needed in deficits), _ROWS_PER_TASK
    )
    pairs_df = checkpoint_df(
        _replicate_base_rows(
            shuffle_join(base_df.filter("turn <= need"), knn_df, ["group", "id"]),
            max_ratio,
            n_tasks,
        )
        .withColumn(
            "neighbour_id", expr(f"near[int(pmod({neighbour_hash}, size(near)))]")
        )
        .select("group", "synthetic_no", "label", "id", "neighbour_id", "vector")
    )
    neighbour_vectors_df = minority_df.selectExpr(
        "group", "id AS neighbour_id", "vector AS far_end"
    )
    interpolated = {
        n: f"vector[{i}] + gap * (far_end[{i}] - vector[{i}])"
        for i, n in enumerate(feature_names)
    }
    return (
        Lookup(neighbour_vectors_df, ["group", "neighbour_id"])
        .attach(pairs_df)
        .withColumn("gap", uniform("group", "synthetic_no", seed=f"{seed}/gap"))
        .selectExpr(
            "group",
            "synthetic_no",
            f"label AS {quoted(label)}",
            "id AS base_id",
            "neighbour_id",
            "gap",
            f"{array_sql(interpolated)} AS vector",
        )
    )


def balance_with_smote(
    df: DataFrame,
    id_col: str,
    features: Features,
    label: str,
    scaler: Scaler = IDENTITY_SCALER,
) -> DataFrame:
    """Return the union of the original and :func:`smote` rows, as label and ``vector`` columns."""
    original_df = as_vectors(df, features, label)
    return original_df.union(
        select_columns(
            smote(df, id_col, features, label, [scaler]), original_df.columns
        )
    )


def as_vectors(df: DataFrame, features: Features, label: str) -> DataFrame:
    """Select the label and assemble the features into ``vector``, matching the synthetic rows."""
    return df.selectExpr(quoted(label), f"{array_sql(features)} AS vector")


def vector_features(features: Features) -> dict[str, str]:
    """Return SQL expressions that read each feature from the array column ``vector``."""
    return {name: f"vector[{i}]" for i, name in enumerate(features)}


def _replicate_base_rows(base_df: DataFrame, max_ratio: int, n_tasks: int) -> DataFrame:
    """Replicate each base row once per ``synthetic_no`` assigned to it.

    If the oversampling ratio is very high, repartition first so that the copies of a base row are
    generated across many tasks.
    """
    stride_sql = f"have * {_LAPS_PER_ROW}"
    chunks_df = base_df.selectExpr(
        "*", f"explode(sequence(turn, need, {stride_sql})) AS first"
    )
    chunk_end_sql = f"least(need, first + {stride_sql} - 1)"
    partitioned_df = (
        chunks_df.repartition(n_tasks, "first")
        if max_ratio > _LAPS_PER_ROW
        else chunks_df
    )
    return partitioned_df.selectExpr(
        "*", f"explode(sequence(first, {chunk_end_sql}, have)) AS synthetic_no"
    )


def _find_minority_neighbours(
    minority_df: DataFrame,
    feature_names: Sequence[str],
    scalers: Sequence[Scaler],
    k: int,
) -> DataFrame:
    """Return the ids of each row's ``k`` nearest neighbours, excluding itself, in the array ``near``."""
    # Round to float32: a scale's last digits depend on partitioning and must not affect tie-breaking.
    scales = np.array(
        [scaler.arrays(feature_names)[1] for scaler in scalers], np.float32
    ).T
    scaled_exprs = {
        name: f"vector[{i}] / {element_at_sql(group_scales, 'group')}"
        for i, (name, group_scales) in enumerate(
            zip(feature_names, scales, strict=True)
        )
    }
    points_df = minority_df.selectExpr(
        "group", "id", f"{array_sql(scaled_exprs)} AS point"
    )
    return (
        knn_join(points_df, points_df, k + 1)
        .filter("neighbour_id != id")
        .groupBy("group", "id", "need")
        .agg(expr("sort_array(collect_list(struct(place, neighbour_id))) AS found"))
        .selectExpr("group", "id", f"slice(found.neighbour_id, 1, {k}) AS near")
    )
