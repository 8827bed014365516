"""Evaluate target transforms and outlier treatments for the price model."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyfit.functions.columns import normalize_features, literal, unpivot_features
from tallyfit.operators.linear import compute_errors, fit_ols
from tallyfit.operators.metrics import regression_metrics
from tallyfit.operators.moments import merged, moments, moments_by
from tallyfit.operators.power_transform import BoxCox
from tallyfit.operators.quantiles import column_quantiles
from tallyfit.operators.scaling import Scaler
from tallyfit.operators.splits import TEST_FOLD
from tallyfit.plans import job
from tallyfit.plans.listings.profile import PRICE_QUANTILE_BOUNDS
from tallyfit.plans.price.model import MODEL_FEATURES
from tallyfit.plans.price.preparation import (
    PricePreprocessor,
    build_train_test_features,
    load_priced_listings,
    split_listings,
    load_clean_listings,
)
from tallyfit.session import run_concurrently, checkpoint_df, create_small_df
from tallyfit.sources.outputs import publish


@job
def price_box_cox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the Box-Cox lambda that best normalizes prices, then apply and invert the transform.

    The saved parameters invert the ``box_cox`` column. ``restored`` is computed before that value
    is rounded to a double, because at a strongly negative lambda distinct prices round to the
    same value.
    """
    prices = checkpoint_df(load_priced_listings(spark, data_dir))
    transform = BoxCox.fit(prices, "price")
    with publish(spark, output_dir) as run:
        run.report("box_cox", asdict(transform.textbook))
    return prices.selectExpr(
        "listing_id",
        "price",
        f"{literal(transform.shift)} AS price_shift",
        f"{literal(transform.power)} AS best_lambda",
        f"{transform.textbook.forward_sql('price')} AS box_cox",
        f"{transform.logarithm.forward_sql('price')} AS log_target",
        f"{transform.inverse_sql(transform.forward_sql('price'))} AS restored",
    )


@job
def price_target_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regressions on raw, log and Box-Cox prices by test error in price units."""
    listings = load_clean_listings(spark, data_dir)
    split = split_listings(listings)
    preprocessor, box_cox = run_concurrently(
        spark,
        lambda: PricePreprocessor.fit(split.train(listings), split.n_train),
        lambda: BoxCox.fit(split.train(listings), "price"),
    )
    features = preprocessor.apply(listings)
    transforms = {"log": box_cox.logarithm, "box_cox": box_cox}
    targets = {"plain": "price"} | {
        name: t.forward_sql("price") for name, t in transforms.items()
    }
    train_moments = moments(
        split.train(features), normalize_features(MODEL_FEATURES) | targets
    )
    prediction_cols = (
        fit_ols(train_moments, MODEL_FEATURES, name).prediction().alias(name)
        for name in targets
    )
    inverse_exprs = {"plain": "plain"} | {
        name: t.inverse_sql(name) for name, t in transforms.items()
    }
    scored = checkpoint_df(split.test(features).select("price", *prediction_cols))
    predictions = unpivot_features(
        scored, inverse_exprs, "target_form", "predicted", ["price"]
    )
    params_df = create_small_df(
        spark,
        [
            ("plain", None, None),
            ("log", box_cox.shift, None),
            ("box_cox", box_cox.shift, box_cox.power),
        ],
        "target_form string, price_shift double, best_lambda double",
    )
    metrics = regression_metrics(predictions, "price", "predicted", ["target_form"])
    return params_df.join(broadcast(metrics), "target_form", "left").selectExpr(
        *params_df.columns,
        f"{literal(split.n_test)} AS n_test",
        f"{literal(split.n_test)} - nvl(n, 0) AS n_undefined",
        "rmse",
        "mae",
        "r2",
    )


@job
def price_outlier_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare keeping, clipping and dropping training price outliers by error on the full test set.

    Outliers are detected either by the percentile bounds or by an absolute z-score above 3.
    """
    features, split = build_train_test_features(load_clean_listings(spark, data_dir))
    prices = split.train(features).select("price")
    low, high = column_quantiles(prices, ["price"], PRICE_QUANTILE_BOUNDS).get(
        "price", (0.0, 0.0)
    )
    z_score = Scaler.standard(moments(prices, ["price"])).scaled(["price"])["price"]
    # Group training rows by outlier rule: 0 = neither, 1 = percentile, 2 = z-score, 3 = both.
    percentile_flag = f"int(price <= {literal(low)} OR price >= {literal(high)})"
    group_sql = f"IF({split.is_test_sql}, {TEST_FOLD}, {percentile_flag} + 2 * int(abs({z_score}) > 3))"
    clipped = {"clipped": f"least(greatest(price, {literal(low)}), {literal(high)})"}
    group_moments = moments_by(
        features, normalize_features([*MODEL_FEATURES, "price"]) | clipped, group_sql
    )
    rows = []
    for treatment, included_groups, label in (
        ("keep", (0, 1, 2, 3), "price"),
        ("clip_percentiles", (0, 1, 2, 3), "clipped"),
        ("drop_percentiles", (0, 2), "price"),
        ("drop_z_scores", (0, 1), "price"),
    ):
        train_moments = merged(group_moments[group] for group in included_groups)
        test_errors = compute_errors(
            fit_ols(train_moments, MODEL_FEATURES, label),
            group_moments[TEST_FOLD],
            "price",
        )
        rows.append(
            (
                treatment,
                train_moments.n,
                test_errors.n,
                test_errors.rmse,
                test_errors.r2,
            )
        )
    schema = "treatment string, n_train bigint, n_test bigint, rmse double, r2 double"
    return create_small_df(spark, rows, schema)
