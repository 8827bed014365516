"""Check the credit models against in-memory reference logistic regressions."""

import math

import numpy as np
import pandas as pd
import pytest

from tallyfit.operators.scaling import SCALERS
from tallyfit.operators.splits import repeated_holdouts
from tallyfit.plans.credit import (
    champion,
    evaluation,
    exploration,
    model,
    preparation,
    selection,
    stability,
)
from tallyfit.plans.credit.uploads import credit_request_ingest
from tallyfit.sources.outputs import get_latest_run
from tallyfit.sources.tables import (
    APPLICANT_CATEGORICAL_COLUMNS,
    APPLICANT_NUMERIC_COLUMNS,
)
from tallyfit.streaming.credit import UploadTables, credit_stream_score
from tests import brute_force as bf
from tests.brute_force import assert_close

NUMBERS = list(APPLICANT_NUMERIC_COLUMNS)
CATEGORIES = list(APPLICANT_CATEGORICAL_COLUMNS)
CREDIT_FEATURES = list(model.MODEL_FEATURES)


def build_reference_features(train_df: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    def get_numeric_features(source_df):
        codes = {
            name: i
            for i, name in enumerate(["<1", "unemployed", "1<=X<4", "4<=X<7", ">=7"])
        }
        return bf.finite(source_df[NUMBERS]).assign(
            employment=source_df.employment.map(codes)
        )

    x = bf.knn_impute(get_numeric_features(df), get_numeric_features(train_df))
    labels = ["18-25", "25-35", "35-50", "50-65", "65+"]
    age_bins = pd.cut(
        x.pop("age"), [18, 25, 35, 50, 65, 100], labels=labels, include_lowest=True
    )
    categorical_df = df[CATEGORIES].fillna(train_df[CATEGORIES].apply(bf.mode))
    x = x.join(pd.get_dummies(age_bins, prefix="age_bin", drop_first=True, dtype=float))
    return x.join(bf.indicators(categorical_df, train_df, CATEGORIES, drop_first=True))


def predict_balanced_proba(x, y, fit_mask, cost=1.0, kind="standard"):
    scaled = bf.fit_scaler(x[fit_mask], kind)(x)
    return bf.predict_proba(
        bf.logistic(
            scaled[fit_mask], y[fit_mask], bf.balanced_sample_weights(y[fit_mask], cost)
        ),
        scaled,
    )


def compute_selector_rankings(x, y, kind="standard", weight=1.0):
    scaled = bf.fit_scaler(x, kind)(x)
    return {
        "rfe": bf.eliminate(scaled, lambda x_subset: bf.logistic(x_subset, y, weight)),
        "f_score": bf.rank_by_score(bf.f_scores(x, y).fillna(0)),
        "chi2": bf.rank_by_score(bf.chi2_scores(scaled - scaled.min() + 1e-6, y)),
    }


@pytest.fixture(scope="module")
def loans(sql, run):
    df = sql("SELECT * FROM credit_applications WHERE risk_class IN (0, 1) ORDER BY 1")
    return df.merge(run(preparation.credit_split), validate="1:1").set_index(
        "application_id"
    )


@pytest.fixture(scope="module")
def x_all(loans):
    return build_reference_features(loans, loans)


@pytest.fixture(scope="module")
def x_split(loans):
    return build_reference_features(loans[loans.side == "train"], loans)


@pytest.fixture(scope="module")
def cv_score(loans, x_split):
    def cross_validate(features, metric=bf.f1, folds=10, cost=1.0):
        x = x_split.reindex(columns=list(features), fill_value=0)
        y = loans.risk_class
        scores = []
        for val_mask in (loans.fold % folds == fold for fold in range(folds)):
            probabilities = predict_balanced_proba(
                x, y, loans.fold.notna() & ~val_mask, cost
            )
            scores.append(metric(y[val_mask], probabilities[val_mask] > 0.5))
        return np.mean(scores)

    return cross_validate


@pytest.fixture(scope="module")
def model_dir(run, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("credit_model"))
    run(model.credit_model_train, model_dir=path)
    return path


def predict_saved_model_proba(terms, x):
    terms = terms.set_index("term")
    scaled = (
        x.reindex(columns=CREDIT_FEATURES, fill_value=0) - terms.feature_mean
    ) / terms.feature_scale
    return bf.predict_proba(terms.coefficient[["const", *CREDIT_FEATURES]], scaled)


def test_split_is_stratified(loans):
    bf.assert_holdout(loans, 0.15)
    test_counts = loans[loans.side == "test"].risk_class.value_counts()
    expected_counts = loans.risk_class.value_counts(normalize=True) * test_counts.sum()
    assert ((test_counts - expected_counts).abs() < 1).all()
    fold_counts = pd.crosstab(loans.fold, loans.risk_class, margins=True).drop("All")
    assert len(fold_counts) == 10 and (fold_counts.max() - fold_counts.min() <= 1).all()


def test_logistic_coefficients_and_cutoff_metrics(run, loans, x_all):
    coefficients = (
        run(evaluation.credit_logistic_fit).set_index(["weighting", "term"]).coefficient
    )
    metrics = run(evaluation.credit_cutoff_metrics).set_index(
        ["weighting", "cutoff_pct"]
    )
    x = bf.fit_scaler(x_all)(x_all)
    y = loans.risk_class
    for weighting, weight in {"equal": 1.0, "cost": 1 + 2 * y.to_numpy()}.items():
        beta = bf.logistic(x, y, weight)
        assert_close(coefficients[weighting].sort_index(), beta.sort_index())
        for cutoff_pct in (40, 50):
            predicted = bf.predict_proba(beta, x) > cutoff_pct / 100
            actual = metrics.loc[weighting, cutoff_pct]
            assert list(actual["tp":"tn"]) == bf.counts(y, predicted)
            assert_close(
                [actual.f1, actual.accuracy],
                [bf.f1(y, predicted), (y == predicted).mean()],
            )


def test_oversampled_model_approximates_weighted_model(run, loans, x_all, model_dir):
    terms = run(model.credit_model_train, model_dir=model_dir)
    x = x_all.reindex(columns=CREDIT_FEATURES, fill_value=0)
    weighted_proba = predict_balanced_proba(
        x, loans.risk_class, loans.side.notna(), cost=3
    )
    assert (predict_saved_model_proba(terms, x) - weighted_proba).abs().mean() < 0.1
    assert_close(terms.set_index("term").feature_mean[CREDIT_FEATURES], x.mean())


def test_batch_and_stream_scores(spark, run, sql, defined, loans, model_dir, tmp_path):
    requests = defined("parsed_requests").set_index(["file_id", "line_no"]).sort_index()
    x = build_reference_features(loans, requests[requests.status == "ok"])
    expected = predict_saved_model_proba(
        run(model.credit_model_train, model_dir=model_dir), x
    )
    actual = run(model.credit_batch_score, model_dir=model_dir).sort_values(
        ["file_id", "line_no"]
    )
    assert_close(
        actual[["credit_amount", "employment"]], x[["credit_amount", "employment"]]
    )
    assert_close(actual.probability, expected)
    assert_close(actual.predicted_class, expected > 0.5)

    options = {
        "model_dir": model_dir,
        "output_dir": str(tmp_path),
        "files_per_batch": 1,
    }
    file_summary = run(credit_stream_score, **options).set_index("file_id").sort_index()
    assert list(file_summary.index) == sorted(
        sql("SELECT DISTINCT file_id FROM request_files").file_id
    )
    status_counts = pd.crosstab(requests.index.get_level_values(0), requests.status)
    status_counts["class_1"] = (expected > 0.5).groupby("file_id").sum()
    columns = ["ok", "no_age", "bad_shape", "bad_number", "class_1"]
    assert_close(
        file_summary.iloc[:, 1:],
        status_counts.reindex(file_summary.index, columns=columns).fillna(0),
    )
    tables = UploadTables.at(spark, str(tmp_path))
    assert tables.predictions.read().count() == len(x)
    assert tables.refused.read().count() == len(requests) - len(x)


def test_holdout_scores(run, loans, x_split):
    actual = run(model.credit_holdout_score).set_index("application_id").sort_index()
    x = x_split.reindex(columns=CREDIT_FEATURES, fill_value=0)
    weighted_proba = predict_balanced_proba(
        x, loans.risk_class, loans.side == "train", cost=3
    )
    assert actual.side.equals(loans.side)
    assert (actual.probability - weighted_proba).abs().mean() < 0.1
    log_odds = np.log(actual.probability / (1 - actual.probability))
    assert_close(bf.predict(x, log_odds, x), log_odds)


def test_train_scores_are_independent_of_test_rows_and_file_layout(
    spark, run, loans, tmp_path
):
    is_test = loans.side == "test"
    modified_df = loans.assign(
        age=loans.age.mask(is_test, 99), job=loans.job.mask(is_test, "A")
    )
    modified_df.sample(frac=1, random_state=0).to_parquet(
        tmp_path / "credit_applications.parquet"
    )
    rescored_df = (
        model.credit_holdout_score(spark, str(tmp_path))
        .where("side = 'train'")
        .toPandas()
    )
    bf.assert_same_rows(
        rescored_df, run(model.credit_holdout_score).query("side == 'train'")
    )


def test_cross_validation(run, loans, x_split, cv_score):
    actual = run(evaluation.credit_cross_validate).sort_values("fold")
    fold_counts = pd.crosstab(loans.fold, loans.risk_class)
    assert list(actual.tp + actual.fn) == list(fold_counts[1]) and list(
        actual.fp + actual.tn
    ) == list(fold_counts[0])
    tolerance = 0.02 + 1 / math.sqrt(loans.fold.count())
    assert abs(actual.f1.mean() - cv_score(CREDIT_FEATURES, cost=3)) <= tolerance
    x = x_split.reindex(columns=CREDIT_FEATURES, fill_value=0)
    y = loans.risk_class
    aucs = []
    for val_mask in (loans.fold == fold for fold in range(10)):
        probabilities = predict_balanced_proba(
            x, y, loans.fold.notna() & ~val_mask, cost=3
        )
        pos_scores, neg_scores = (
            probabilities[val_mask & (y == label)].to_numpy() for label in (1, 0)
        )
        aucs.append((np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2)
    assert (
        abs(actual.auc.mean() - np.mean(aucs)) < 0.02
        and (actual.auc - aucs).abs().max() < 0.1
    )


def test_variance_inflation(run, x_all):
    actual = run(evaluation.credit_vif).sort_values("place")
    x = x_all[CREDIT_FEATURES]
    for name, vif, _ in actual.itertuples(index=False):
        assert_close(
            vif,
            x[name] @ x[name] / np.linalg.lstsq(x.drop(columns=name), x[name])[1][0],
        )
    assert actual.vif.is_monotonic_increasing


def test_rank_fusion_and_votes(run, loans, x_all):
    rankings = compute_selector_rankings(x_all, loans.risk_class)
    fused = run(selection.credit_rank_fusion)
    for selector, rank_column in {
        "rfe": "rfe_rank",
        "f_score": "f_rank",
        "chi2": "chi2_rank",
    }.items():
        assert (
            list(fused.sort_values([rank_column, "feature"]).feature)
            == rankings[selector]
        )
    assert fused.sort_values(["mean_rank", "feature"]).place.is_monotonic_increasing
    scaled = bf.fit_scaler(x_all)(x_all)[fused.feature]
    assert_close(
        fused.chi2, bf.chi2_scores(scaled - scaled.min() + 1e-6, loans.risk_class)
    )
    assert_close(fused.f_score, bf.f_scores(scaled, loans.risk_class).fillna(0))
    votes = run(selection.credit_feature_votes)
    for selector, ranking in rankings.items():
        assert set(votes.feature[votes[f"by_{selector}"]]) == set(ranking[:25])
    assert votes.votes.sum() == 75


def test_feature_subsets_are_ranked_by_cv_f1(run, loans, x_split, cv_score):
    actual = (
        run(selection.credit_subset_tournament)
        .sort_values("place")
        .set_index("candidate")
    )
    is_train = loans.side == "train"
    rankings = compute_selector_rankings(x_split[is_train], loans.risk_class[is_train])
    for selector, ranking in rankings.items():
        assert list(actual.features[selector]) == sorted(ranking[:25])
    assert set(actual.features["union_20"]) == {
        name for r in rankings.values() for name in r[:20]
    }
    assert actual.f1.round(9).is_monotonic_decreasing
    assert_close(
        actual.f1, [cv_score(features, cost=3) for features in actual.features]
    )


def test_best_prefix_maximises_cv_f1(run, cv_score):
    actual = run(selection.credit_best_prefix).sort_values("k")
    assert (
        list(actual.k)
        == list(range(5, 31))
        == [len(features) for features in actual.features]
    )
    assert list(actual.index[actual.chosen]) == [actual.f1.round(9).idxmax()]
    assert_close(
        actual.f1[::5], [cv_score(features) for features in actual.features[::5]]
    )


def test_forward_selection_rfe_cv_and_selector_comparison(
    run, loans, x_split, cv_score
):
    forward_steps = run(selection.credit_forward_selection).sort_values("round_no")
    selected = list(forward_steps.feature)
    expected = [
        cv_score(selected[:k], bf.macro_f1, folds=5) for k in forward_steps.round_no
    ]
    assert_close(forward_steps.macro_f1, expected)
    assert (forward_steps.gain > 0.001).all()
    x_unselected = x_split.drop(columns=selected)
    candidate_scores = [
        cv_score([*selected, name], bf.macro_f1, folds=5) for name in x_unselected
    ]
    assert max(candidate_scores) <= expected[-1] + selection.FORWARD_MIN_GAIN

    rfe_results = run(selection.credit_rfe_cv).sort_values("k")
    y = loans.risk_class
    is_train = loans.side == "train"
    ranking = compute_selector_rankings(
        x_split[is_train], y[is_train], weight=bf.balanced_sample_weights(y[is_train])
    )["rfe"]
    assert [list(features) for features in rfe_results.features] == [
        sorted(ranking[:k]) for k in rfe_results.k
    ]
    scores = []
    for val_mask in (loans.fold % 5 == fold for fold in range(5)):
        fit_mask = is_train & ~val_mask
        fold_ranking = compute_selector_rankings(
            x_split[fit_mask],
            y[fit_mask],
            weight=bf.balanced_sample_weights(y[fit_mask]),
        )["rfe"]
        predicted = (
            predict_balanced_proba(x_split[fold_ranking[:k]], y, fit_mask)[val_mask]
            > 0.5
            for k in rfe_results.k[::4]
        )
        scores.append([bf.f1(y[val_mask], y_pred) for y_pred in predicted])
    assert_close(rfe_results.f1[::4], np.mean(scores, axis=0))

    comparison = run(selection.credit_selector_duel).set_index("selector")
    assert list(comparison.features["forward"]) == sorted(selected)
    assert list(comparison.features["rfe_cv"]) == list(
        rfe_results.features[rfe_results.chosen].item()
    )
    assert list(comparison.index[comparison.is_winner]) == [
        comparison.cv_macro_f1.idxmax()
    ]
    for row in comparison.itertuples():
        predicted = (
            predict_balanced_proba(x_split[row.features], y, is_train)[~is_train] > 0.5
        )
        np.testing.assert_allclose(row[5:9], bf.counts(y[~is_train], predicted), atol=1)


@pytest.mark.parametrize("scaler", SCALERS)
def test_selection_sweep(run, loans, x_split, scaler):
    actual = run(champion.credit_selection_sweep).set_index(["scaler", "selector", "k"])
    assert len(actual) == 9 * x_split.shape[1] and actual.is_best.sum() == 9
    y, fold_scores = loans.risk_class, {}
    for val_mask in (loans.fold == fold for fold in range(10)):
        fit_mask = loans.fold.notna() & ~val_mask
        rankings = compute_selector_rankings(x_split[fit_mask], y[fit_mask], scaler)
        for selector, ranking in rankings.items():
            for k in (1, 7, 30):
                probabilities = predict_balanced_proba(
                    x_split[ranking[:k]], y, fit_mask, kind=scaler
                )
                score = bf.f1(y[val_mask], probabilities[val_mask] > 0.5)
                fold_scores.setdefault((scaler, selector, k), []).append(score)
    assert_close(
        actual.f1[list(fold_scores)], np.mean(list(fold_scores.values()), axis=1)
    )


def test_champion_model_is_best_sweep_candidate(spark, run, loans, x_split, tmp_path):
    actual = run(champion.credit_champion_model, model_dir=str(tmp_path)).sort_values(
        "application_id"
    )
    best_configs = (
        run(champion.credit_selection_sweep)
        .query("is_best")
        .set_index(["scaler", "selector"])
    )
    y = loans.risk_class
    is_train = loans.side == "train"
    candidates = []
    for scaler in SCALERS:
        for selector, ranking in compute_selector_rankings(
            x_split[is_train], y[is_train], scaler
        ).items():
            x, scores = x_split[ranking[: best_configs.k[scaler, selector]]], []
            for val_mask in (loans.fold == fold for fold in range(10)):
                probabilities = predict_balanced_proba(
                    x, y, is_train & ~val_mask, kind=scaler
                )
                scores.append(bf.f1(y[val_mask], probabilities[val_mask] > 0.5))
            candidates.append((np.mean(scores), scaler, selector, x))
    reported = get_latest_run(spark, str(tmp_path)).read_json("candidates")
    assert [candidate["features"] for candidate in reported] == [
        list(x) for *_, x in candidates
    ]
    assert_close(
        [candidate["measures"]["f1"] for candidate in reported],
        [f1 for f1, *_ in candidates],
    )
    _, scaler, selector, x = max(
        candidates, key=lambda candidate: round(candidate[0], 9)
    )
    assert set(zip(actual.scaler, actual.selector, actual.k)) == {
        (scaler, selector, x.shape[1])
    }
    assert list(actual.side) == list(loans.side)
    assert_close(
        actual.probability, predict_balanced_proba(x, y, is_train, kind=scaler)
    )
    assert_close(actual.predicted_class, actual.probability > 0.5)


def test_fixed_feature_jobs_handle_high_cardinality_categories(
    spark, run, sql, data_dir, tmp_path
):
    df = sql("SELECT * FROM credit_applications WHERE risk_class IN (0, 1)")
    df = df.sample(2_400, replace=True, random_state=0).assign(
        application_id=range(2_400)
    )
    df["job"] = [*(f"job {n}" for n in range(2_300)), *["job 7", None] * 50]
    df.to_parquet(tmp_path / "credit_applications.parquet", index=False)
    (tmp_path / "request_files.parquet").symlink_to(f"{data_dir}/request_files.parquet")
    df = df.set_index("application_id")
    model_options = {"model_dir": str(tmp_path / "model")}

    def run_job(job, **options):
        return job(spark, str(tmp_path), **options).toArrow().to_pandas()

    x = build_reference_features(df, df)
    prepared = run_job(preparation.credit_prepare).sort_values("application_id")
    assert list(prepared.job) == list(df.job.fillna("job 7"))
    encoded = run_job(preparation.credit_features).sort_values("application_id")
    one_hot_df = x.drop(columns=list(preparation.NUMERIC_FEATURES)).sort_index(axis=1)
    expected_indicators = [
        list(one_hot_df.columns[mask]) for mask in one_hot_df.to_numpy() > 0
    ]
    assert list(map(list, encoded.indicators)) == expected_indicators
    assert set(encoded.n_features) == {x.shape[1]}
    terms = run_job(model.credit_model_train, **model_options).set_index("term")
    assert_close(terms.feature_mean[CREDIT_FEATURES], x[CREDIT_FEATURES].mean())
    scored = run_job(model.credit_batch_score, **model_options)
    assert (
        scored.probability.count() == (run(credit_request_ingest).status == "ok").sum()
    )
    expected_vif = np.diag(x[CREDIT_FEATURES].T @ x[CREDIT_FEATURES]) * np.diag(
        np.linalg.inv(x[CREDIT_FEATURES].T @ x[CREDIT_FEATURES])
    )
    assert_close(
        run_job(evaluation.credit_vif).set_index("feature").vif[CREDIT_FEATURES],
        expected_vif,
    )


def test_repeated_holdout_covers_all_runs_and_feature_sets(run, loans):
    actual = run(stability.credit_repeated_holdout)
    assert len(actual) == 200 and set(actual.n_test) == {(loans.side == "test").sum()}
    assert actual.groupby("feature_set").f1.nunique().min() > 10


def test_shared_preprocessing_matches_refitting_per_split(
    spark, data_dir, loans, x_all
):
    applications = preparation.load_encoded_applications(spark, data_dir)
    splits = repeated_holdouts(
        applications, "application_id", 0.4, [1, 2], strata="risk_class"
    )
    # The initial search width is deliberately too small, which forces the search to expand.
    prepared_df, vocabularies = stability.prepare_for_runs(
        applications, splits, list(x_all), width=10
    )
    confusion_counts = stability.evaluate_feature_sets(
        applications, splits, [CREDIT_FEATURES]
    )
    for split_index, vocabulary in enumerate(vocabularies):
        split_df = prepared_df.where(
            f"getbit(fitted | assessed, {split_index}) = 1"
        ).orderBy("application_id")
        features = vocabulary.features()
        actual = np.array(
            split_df.selectExpr(
                f"getbit(fitted, {split_index})", *features.values()
            ).collect()
        )
        is_train = pd.Series(actual[:, 0] == 1, loans.index)
        x = build_reference_features(loans[is_train], loans)
        assert_close(actual[:, 1:], x[list(features)])
        predicted = (
            predict_balanced_proba(
                x[CREDIT_FEATURES], loans.risk_class, is_train, cost=3
            )[~is_train]
            > 0.5
        )
        expected_counts = bf.counts(loans.risk_class[~is_train], predicted)
        np.testing.assert_allclose(
            confusion_counts[split_index][0], expected_counts, atol=1
        )


def test_smote_interpolates_between_nearest_neighbours(spark, run, loans, tmp_path):
    actual = run(exploration.credit_smote, output_dir=str(tmp_path))
    complete = loans[bf.finite(loans[NUMBERS]).notna().all(axis=1)]
    minority = complete[complete.risk_class == 1][NUMBERS]
    assert sorted(actual.synthetic_no) == list(
        range(1, len(complete) - 2 * len(minority) + 1)
    )
    base, neighbour = (
        minority.loc[actual[id_column]].to_numpy()
        for id_column in ("base_id", "neighbour_id")
    )
    assert_close(
        actual[NUMBERS], base + actual[["gap"]].to_numpy() * (neighbour - base)
    )
    assert (actual.base_id != actual.neighbour_id).all() and abs(
        actual.gap.mean() - 0.5
    ) < 0.1
    for start, end in zip(base, neighbour, strict=True):
        fifth_nearest_distance = np.sort(
            bf.mean_squared_distances(start, minority.to_numpy())
        )[5]
        assert np.mean((end - start) ** 2) <= fifth_nearest_distance
    class_counts = (
        get_latest_run(spark, str(tmp_path))
        .read_table("balanced")
        .groupBy("risk_class")
        .count()
    )
    assert [n for _, n in class_counts.collect()] == [len(complete) - len(minority)] * 2
