"""The price models against least squares on in-memory tables."""

import math

import numpy as np
import pandas as pd
import pytest

from tallyfit.definitions import SQL_MACROS
from tallyfit.operators.power_transform import BoxCox
from tallyfit.plans.listings.profile import price_quantiles_approx
from tallyfit.plans.price import log_model, model, preparation, selection, targets
from tallyfit.plans.price.model import MODEL_FEATURES
from tallyfit.sources.outputs import get_latest_run
from tallyfit.sources.tables import AMENITIES, LISTING_FEED
from tallyfit.streaming import prices
from tests import brute_force as bf
from tests.brute_force import assert_close

FEATURES = list(preparation.FEATURES)
NEIGHBOURHOOD_PRICE_COLUMN = "neighbourhood_median_price"
CATEGORICAL_COLUMNS = [
    "property_group",
    "room_type",
    "bed_type",
    "cancellation_policy",
    "city",
]


def load_clean_rows(sql, table: str, key: str) -> pd.DataFrame:
    rate = SQL_MACROS["decimal"].format(
        x="trim(replace(host_response_rate, '%', ''), ' ')"
    )
    query = f"""
        SELECT DISTINCT * REPLACE (
            coalesce({rate}, 0) AS host_response_rate, if(cleaning_fee, 1, 0) AS cleaning_fee,
            if(host_identity_verified = 't', 1, 0) AS host_identity_verified)
        FROM {table} LEFT JOIN property_groups USING (property_type)"""
    return sql(query).set_index(key, drop=False).sort_index().rename_axis(None)


def build_reference_features(
    training: pd.DataFrame, rows: pd.DataFrame
) -> pd.DataFrame:
    medians = training.groupby("neighbourhood").price.median()
    training, rows = (
        t.assign(**{NEIGHBOURHOOD_PRICE_COLUMN: t.neighbourhood.map(medians)})
        for t in (training, rows)
    )
    x = bf.finite(rows[FEATURES[:10]]).fillna(
        bf.finite(training[FEATURES[:10]]).median()
    )
    for name, (source, level) in preparation.INDICATORS.items():
        x[name] = 1.0 * (rows[source].fillna(bf.mode(training[source])) == level)
    for name in FEATURES:
        if name.endswith("_squared"):
            x[name] = x[name.removesuffix("_squared")] ** 2
        elif "_x_" in name:
            x[name] = x[name.split("_x_")].prod(axis=1)
    return x.assign(
        reviews_per_guest=x.number_of_reviews / (x.accommodates + 1),
        cleaning_per_guest=x.cleaning_fee / (x.accommodates + 1),
        has_reviews=1.0 * (x.number_of_reviews > 0),
        strict_guests=(x.policy_strict + x.policy_super_strict_60) * x.accommodates,
        luxury_indicator=x[NEIGHBOURHOOD_PRICE_COLUMN]
        * ((x.bedrooms >= 3) & (x.bathrooms >= 2)),
    )


@pytest.fixture(scope="module")
def listings(sql, run):
    rows = load_clean_rows(sql, "listings", "listing_id")
    split = run(preparation.listing_split).set_index("listing_id")
    return rows[np.isfinite(rows.price)].join(split)


@pytest.fixture(scope="module")
def feed(sql):
    return load_clean_rows(sql, "listing_feed", "feed_id")


@pytest.fixture(scope="module")
def x_all(listings):
    return build_reference_features(listings, listings)


@pytest.fixture(scope="module")
def x_split(listings):
    return build_reference_features(listings[listings.side == "train"], listings)


@pytest.fixture(scope="module")
def model_dir(run, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("price_model"))
    run(model.price_model_train, model_dir=folder)
    return folder


@pytest.fixture(scope="module")
def scored_feed(listings, feed, x_all):
    predicted = bf.predict(
        x_all[MODEL_FEATURES], listings.price, build_reference_features(listings, feed)
    )
    return feed.assign(predicted_price=predicted, error=feed.price - predicted)


def build_fold_masks(listings):
    return [
        (listings.fold.notna() & (listings.fold != i), listings.fold == i)
        for i in range(5)
    ]


def validation(x, y, fit, assess):
    predicted = bf.predict(x[fit], y[fit], x)
    n = fit.sum()
    k = 1 + np.linalg.matrix_rank(bf.fit_scaler(x[fit])(x[fit]))
    unexplained = 1 - bf.r2(y[fit], predicted[fit])
    deviance = n * (math.log(2 * math.pi * unexplained) + 1)
    return [
        bf.rmse(y[assess], predicted[assess]),
        bf.r2(y[assess], predicted[assess]),
        1 - unexplained * (n - 1) / (n - k),
        deviance + 2 * k,
        deviance + k * math.log(n),
    ]


def reference_rfe(x, y):
    return bf.eliminate(x, lambda some: bf.slopes(some, y))


def compute_errors_by_feature_count(x, y):
    scaled, errors = bf.fit_scaler(x)(x), []
    for held in np.array_split(x.index, 5):
        rest, known = scaled.drop(held), y.drop(held)
        order = reference_rfe(rest, known)
        fits = (
            bf.predict(rest[order[:k]], known, scaled.loc[held], "none")
            for k in range(1, 51)
        )
        errors.append([bf.rmse(y[held], fit) ** 2 for fit in fits])
    return np.array(errors)


def test_split_has_exact_sizes(listings):
    bf.assert_holdout(listings, 0.2)
    sizes = listings.fold.value_counts().sort_index()
    assert list(sizes) == [len(part) for part in np.array_split(range(sizes.sum()), 5)]
    assert listings.fold.isna().equals(listings.side == "test")


def test_trained_model_and_its_files(spark, run, listings, x_all, model_dir):
    terms = run(model.price_model_train, model_dir=model_dir).set_index("term")
    x = x_all[MODEL_FEATURES]
    assert len(terms) == 42
    assert_close(
        terms.coefficient[MODEL_FEATURES],
        bf.slopes(bf.fit_scaler(x)(x), listings.price),
    )
    assert_close(terms.feature_mean[MODEL_FEATURES], x.mean())
    assert_close(terms.loc["const"], [listings.price.mean(), np.nan, np.nan])
    labels = get_latest_run(spark, model_dir).read_csv(
        "test_labels", "listing_id bigint, price double"
    )
    assert set(labels.toPandas().listing_id) == set(
        listings.index[listings.side == "test"]
    )


def test_validation(run, listings, x_split):
    got = (
        run(model.price_model_validate)
        .set_index("held_out")
        .drop(columns=["n_fit", "n_eval"])
    )
    x, y = x_split[MODEL_FEATURES], listings.price
    by_fold = np.array(
        [validation(x, y, *masks) for masks in build_fold_masks(listings)]
    )
    assert_close(got.loc[[f"fold_{i}" for i in range(5)]], by_fold)
    assert_close(got.loc[["cv_mean", "cv_std"]], [by_fold.mean(0), by_fold.std(0)])
    assert_close(
        got.loc["test"], validation(x, y, listings.fold.notna(), listings.fold.isna())
    )


def test_batch_scores_and_accuracy_report(run, scored_feed, model_dir, tmp_path):
    scores = run(model.price_batch_score, model_dir=model_dir, output_dir=str(tmp_path))
    bf.assert_same_rows(
        scores, scored_feed[["feed_id", "listing_id", "predicted_price"]]
    )
    report = run(model.price_accuracy_report, predictions_dir=str(tmp_path))
    known = scored_feed[np.isfinite(scored_feed.price)]
    bands = pd.cut(known.price, model.PRICE_EDGES, labels=model.PRICE_RANGE_LABELS)
    groups = {"all": known, **dict(list(known.groupby(bands, observed=True)))}
    assert set(report.price_range) == set(groups)
    for name, *got in report.itertuples(index=False):
        y = groups[name].price
        fitted = groups[name].predicted_price
        percent = (100 * (y - fitted).abs() / y)[y > 0]
        error = bf.rmse(y, fitted)
        explained = bf.r2(y, fitted) if y.nunique() > 1 else np.nan
        assert_close(
            got[:5], [len(y), error**2, error, (y - fitted).abs().mean(), explained]
        )
        shares = [(percent <= 20).mean(), (percent <= 30).mean()]
        assert_close(got[5:], [y.mean(), fitted.mean(), percent.median(), *shares])


def test_an_absent_input_scores_like_a_missing_one(spark, data_dir, model_dir):
    saved = model.PriceModel.load(get_latest_run(spark, model_dir))
    feed = LISTING_FEED.read(spark, data_dir)
    absent, missing = (
        saved.score(rows).select("feed_id", "predicted_price").toPandas()
        for rows in (feed.drop("beds"), feed.withColumn("beds", feed.beds * math.nan))
    )
    bf.assert_same_rows(absent, missing)


def test_prediction_line(spark, run, scored_feed, model_dir, tmp_path):
    folders = {name: str(tmp_path / name) for name in ("predictions_dir", "output_dir")}
    run(
        model.price_batch_score,
        model_dir=model_dir,
        output_dir=folders["predictions_dir"],
    )
    got = run(model.price_prediction_line, **folders)
    known = scored_feed[np.isfinite(scored_feed.price)]
    residuals = known.price - known.predicted_price
    line = np.polyfit(known.price, known.predicted_price, 1)
    assert_close(got, [[len(known), *line, residuals.mean()]])
    bins = (
        get_latest_run(spark, folders["output_dir"])
        .read_table("residual_histogram")
        .orderBy("bin_no")
    )
    assert [row.n for row in bins.collect()] == list(np.histogram(residuals, 100)[0])


def test_streamed_scores_keep_the_newest_message(run, scored_feed, model_dir):
    got = run(prices.price_stream_score, model_dir=model_dir, files_per_batch=1)
    ordered = scored_feed.sort_values(["updated_at", "feed_id"], na_position="first")
    bf.assert_same_rows(
        got, ordered.drop_duplicates("listing_id", keep="last")[got.columns]
    )


def test_streamed_daily_error(run, scored_feed, model_dir):
    got = run(prices.price_stream_daily_error, model_dir=model_dir, files_per_batch=1)
    known = scored_feed[np.isfinite(scored_feed.price)]
    wanted = known.groupby(
        [known.updated_at.dt.date.rename("update_day"), "city"]
    ).error.agg(
        n="size",
        mean_error="mean",
        mae=lambda e: e.abs().mean(),
        rmse=lambda e: bf.rmse(e, 0),
    )
    bf.assert_same_rows(got, wanted.reset_index())


def test_feature_impact(run, listings, x_all, model_dir):
    got = run(model.price_feature_impact, model_dir=model_dir).sort_values("place")
    x = x_all[MODEL_FEATURES]
    slopes = bf.slopes(bf.fit_scaler(x)(x), listings.price)
    assert list(got.feature) == bf.rank_by_score(slopes.abs())[:15]
    assert_close(got.coefficient, slopes[got.feature])
    assert_close(got.correlation, x[got.feature].corrwith(listings.price))


def test_feature_impact_treats_copies_and_gaps_alike_without_a_saved_model(
    run, model_dir
):
    got = run(model.price_feature_impact).sort_values("place")
    wanted = run(model.price_feature_impact, model_dir=model_dir).sort_values("place")
    assert list(got.feature) == list(wanted.feature)
    assert_close(got.coefficient, wanted.coefficient)
    assert_close(got.correlation, wanted.correlation)


def test_scores_from_json_files(run, listings, feed, x_all):
    got = run(model.price_json_model_score).sort_values("feed_id")
    y = listings.price
    wanted = bf.predict(
        x_all[model.PORTABLE_FEATURES], y, build_reference_features(listings, feed)
    )
    assert_close(got.predicted_price, wanted)
    assert_close(got.standard_score, (wanted - y.mean()) / y.std(ddof=0))


def test_f_scores(run, listings, x_all):
    got = run(selection.price_f_scores).sort_values("place")
    wanted = bf.f_scores(x_all, listings.price)
    assert list(got.feature) == bf.rank_by_score(wanted)
    assert_close(got.f_score, wanted[got.feature])
    assert_close(
        got.p_value, [bf.t_tail(math.sqrt(f), len(x_all) - 2) for f in got.f_score]
    )


def test_elimination_ranking(run, listings, x_all):
    got = run(selection.price_rfe_ranking).sort_values("place")
    x, y = bf.fit_scaler(x_all)(x_all), listings.price
    order = reference_rfe(x, y)
    assert list(got.feature) == order
    assert_close(
        got.coefficient, [bf.slopes(x[order[:k]], y).iloc[-1] for k in got.place]
    )
    assert_close(got.r2, [bf.r2(y, bf.predict(x[order[:k]], y, x)) for k in got.place])


def test_cross_validated_elimination(run, listings, x_all):
    got = run(selection.price_rfe_cv).sort_values("k")
    errors = compute_errors_by_feature_count(x_all, listings.price)
    assert_close(got.cv_mse, errors.mean(0))
    assert_close(got.cv_mse_std, errors.std(0))
    assert list(got.k[got.chosen]) == [errors.mean(0).round(6).argmin() + 1]
    order = reference_rfe(bf.fit_scaler(x_all)(x_all), listings.price)
    assert [list(names) for names in got.features] == [sorted(order[:k]) for k in got.k]


def reference_selector_sweep(x, y, listings, kind, measure):
    found = {}
    for fit, assess in build_fold_masks(listings):
        fit = fit & y.notna()
        scaled = bf.fit_scaler(x[fit], kind)(x)
        orders = {
            "rfe": reference_rfe(scaled[fit], y[fit]),
            "f_score": bf.rank_by_score(bf.f_scores(x[fit], y[fit])),
        }
        for selector, order in orders.items():
            for k in range(6, 30):
                predicted = bf.predict(
                    scaled.loc[fit, order[:k]], y[fit], scaled[assess], "none"
                )
                found.setdefault((selector, k), []).append(
                    measure(y[assess], predicted)
                )
    return {candidate: np.mean(by_fold, axis=0) for candidate, by_fold in found.items()}


@pytest.mark.parametrize("kind", ["minmax", "standard", "robust"])
def test_selection_sweep(run, listings, x_split, kind):
    got = (
        run(selection.price_selection_sweep)
        .query("scaler == @kind")
        .set_index(["selector", "k"])
    )
    wanted = reference_selector_sweep(
        x_split, listings.price, listings, kind, lambda *p: (bf.rmse(*p), bf.r2(*p))
    )
    assert_close(got.loc[list(wanted), ["rmse", "r2"]], list(wanted.values()))
    assert set(got.index[got.is_best]) == set(
        got.rmse.round(8).groupby("selector").idxmin()
    )


def test_leaderboard(run, listings, x_split):
    got = run(selection.price_selector_leaderboard).sort_values("place")
    y = listings.price
    train = listings.side == "train"
    sets = got.set_index(["selector", "k"]).features.map(set)
    by_elimination = reference_rfe(
        bf.fit_scaler(x_split[train])(x_split[train]), y[train]
    )
    by_f_score = bf.rank_by_score(bf.f_scores(x_split[train], y[train]))
    best_size = (
        10
        + compute_errors_by_feature_count(x_split[train], y[train])
        .mean(0)[9:]
        .round(6)
        .argmin()
    )
    assert sets["rfe_cv", 10] == set(by_elimination[:best_size])
    assert sets["intersection", 30] == set(by_elimination[:30]) & set(by_f_score[:30])
    assert sets["union", 20] == set(by_elimination[:20]) | set(by_f_score[:20])
    assert got.test_rmse.round(8).is_monotonic_increasing
    for row in got.itertuples(index=False):
        x = x_split[row.features]
        means = np.mean(
            [validation(x, y, *masks)[:2] for masks in build_fold_masks(listings)],
            axis=0,
        )
        assert_close(row[3:-1], [*means, *validation(x, y, train, ~train)])


def test_repeated_holdout(run, listings, x_all):
    got = run(selection.price_repeated_holdout).sort_values("run_no")
    x = x_all.assign(elevator=listings.elevator.fillna(0))[
        list(selection.SMALL_MODEL_FEATURES)
    ]
    assert len({tuple(ids) for ids in got.test_ids}) == 100
    assert list(got.index[got.is_best]) == [got.rmse_capped.idxmin()]
    for row in got.itertuples():
        actual, known = listings.price[row.test_ids], listings.price.drop(row.test_ids)
        assert (row.n_train, row.n_test) == (
            len(known),
            min(math.ceil(len(x) / 5), 10_000),
        )
        plain, capped = (
            bf.predict(x.drop(row.test_ids), y, x.loc[row.test_ids])
            for y in (known, known.clip(upper=1500))
        )
        assert_close(
            [row.rmse_plain, row.r2_plain],
            [bf.rmse(actual, plain), bf.r2(actual, plain)],
        )
        assert_close(row.rmse_capped, bf.rmse(actual, capped))


def box_cox_log_likelihood(y, power):
    return (power - 1) * np.log(y).sum() - len(y) / 2 * np.log(
        np.var((y**power - 1) / power)
    )


def assert_optimal_box_cox_power(prices, shift, power):
    assert shift == (prices.min() - 1e-6 if prices.min() <= 0 else 0)
    nearby = [
        box_cox_log_likelihood(prices - shift, power + step)
        for step in (-1e-5, 0, 1e-5)
    ]
    assert np.argmax(nearby) == 1


def test_box_cox(spark, run, listings, tmp_path):
    got = run(targets.price_box_cox, output_dir=str(tmp_path)).sort_values("listing_id")
    saved = BoxCox(**get_latest_run(spark, str(tmp_path)).read_json("box_cox"))
    inverted = (
        spark.createDataFrame(got).selectExpr(saved.inverse_sql("box_cox")).collect()
    )
    assert_close(np.ravel(inverted), listings.price)
    [shift], [power] = got.price_shift.unique(), got.best_lambda.unique()
    assert_optimal_box_cox_power(listings.price, shift, power)
    assert_close(got.box_cox, ((listings.price - shift) ** power - 1) / power)
    assert_close(got.log_target, np.log(listings.price - shift))
    assert_close(got.restored, listings.price)


def test_target_transforms(run, listings, x_split):
    got = run(targets.price_target_transforms).set_index("target_form")
    train = listings.side == "train"
    x = x_split[MODEL_FEATURES]
    shift, power = got.loc["box_cox", ["price_shift", "best_lambda"]]
    y = listings.price[train]
    assert_optimal_box_cox_power(y, shift, power)

    def fitted(target):
        return bf.predict(x[train], target, x[~train])

    base = 1 + power * fitted(((y - shift) ** power - 1) / power)
    predictions = {
        "plain": fitted(y),
        "log": np.exp(fitted(np.log(y - shift))) + shift,
        "box_cox": base[base > 0] ** (1 / power) + shift,
    }
    for form, predicted in predictions.items():
        actual = listings.price[predicted.index]
        errors = [bf.rmse(actual, predicted), (actual - predicted).abs().mean()]
        wanted = [len(base), len(base) - len(actual), *errors, bf.r2(actual, predicted)]
        assert_close(got.loc[form, "n_test":], wanted)


def test_outlier_treatments(run, listings, x_split):
    got = run(targets.price_outlier_treatments).set_index("treatment")
    y, actual = (listings.price[listings.side == side] for side in ("train", "test"))
    low, high = y.quantile([0.00025, 0.99925])
    for treatment, target in {
        "keep": y,
        "clip_percentiles": y.clip(low, high),
        "drop_percentiles": y[(y > low) & (y < high)],
        "drop_z_scores": y[(y - y.mean()).abs() <= 3 * y.std(ddof=0)],
    }.items():
        x = x_split[MODEL_FEATURES]
        pairs = actual, bf.predict(x.loc[target.index], target, x.loc[actual.index])
        assert_close(
            got.loc[treatment],
            [len(target), len(actual), bf.rmse(*pairs), bf.r2(*pairs)],
        )


@pytest.fixture(scope="module")
def log_design(listings, defined):
    derived = defined("log_features").set_index("listing_id").sort_index()
    cleaned = defined("cleaned_listings").set_index("listing_id")
    numbers = derived.drop(columns=["log_price", "host_stage"]).join(
        listings[list(AMENITIES)]
    )
    numbers = numbers.join(cleaned.loc[:, "host_response_rate":"instant_bookable"])
    train = listings.side == "train"
    texts = listings[CATEGORICAL_COLUMNS].join(derived.host_stage)
    texts = texts.fillna(texts[train].apply(bf.mode))
    flags = bf.indicators(texts, texts[train], texts.columns, drop_first=True)
    return numbers.fillna(numbers[train].median()).join(flags), derived.log_price


def test_log_price_model(run, listings, log_design):
    got = run(log_model.log_price_model).sort_values("listing_id")
    x, y = log_design
    train = (listings.side == "train") & y.notna()
    wanted = bf.predict(x[train], y[train], x).clip(0, math.log(2001))
    assert list(got.side) == list(listings.side)
    assert_close(got.predicted_log, wanted)
    assert_close(got.predicted_price, np.expm1(wanted))


def test_log_price_sweep(run, listings, log_design):
    def measure(actual, predicted):
        clipped = predicted.clip(0, math.log(2001))
        return bf.rmse(listings.price[actual.index], np.expm1(clipped)), bf.r2(
            actual, clipped
        )

    got = run(log_model.log_price_sweep).set_index(["selector", "k"])
    wanted = reference_selector_sweep(*log_design, listings, "none", measure)
    assert_close(got.loc[list(wanted), ["rmse_price", "r2_log"]], list(wanted.values()))


def test_approximate_quantiles_are_close_in_rank(run, listings):
    got = run(price_quantiles_approx)
    groups = dict(list(listings.groupby("neighbourhood").price))
    assert len(got) == 5 * len(groups)
    for place, pct, n, price in got.itertuples(index=False):
        first = (groups[place] < price).sum() + 1
        last = (groups[place] <= price).sum()
        assert n == len(groups[place]) and first <= last
        assert first - (0.001 * n + 1) <= n * pct / 100 <= last + 0.001 * n + 1
