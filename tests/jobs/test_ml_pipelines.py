"""Tests for the ``pyspark.ml`` stages: pipelines, hyperparameter tuning and persistence."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import TrainValidationSplit

from tallyfit.ml.features import ColumnScaler, MissingValueImputer
from tallyfit.ml.models import LeastSquaresRegressor, LogisticClassifier
from tallyfit.plans.price.model import price_batch_score
from tallyfit.plans.price.pipeline import price_pipeline_train
from tallyfit.sources.outputs import get_latest_run
from tests import brute_force as bf


def make_synthetic_rows() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    rows = pd.DataFrame(
        {"size": rng.normal(9, 3, 200), "kind": rng.choice([*"abC"], 200)}
    )
    score = rows["size"] + 4 * (rows.kind == "a") + rng.normal(size=200)
    return rows.assign(id=rows.index, score=score, label=1.0 * (score > 10))


def test_saved_pipeline_scores_feed_in_new_session(spark, run, data_dir, tmp_path):
    run(price_pipeline_train, model_dir=f"{tmp_path}/model")
    dirs = {
        "data": data_dir,
        "model": f"{tmp_path}/model",
        "result": f"{tmp_path}/scores",
    }
    options = [f"--{name}-dir={path}" for name, path in dirs.items()]
    command = [sys.executable, "-m", "tallyfit", "price_pipeline_score", *options]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=300)
    actual = get_latest_run(spark, dirs["result"]).read_table("result").toPandas()
    bf.assert_same_rows(actual, run(price_batch_score), tolerance=1e-6)


def test_classifier_pipeline_round_trips_before_and_after_fit(spark, tmp_path):
    rows = make_synthetic_rows()
    rows.loc[::9, "size"] = np.nan
    stages = [
        MissingValueImputer(strategies={"size": "median"}),
        ColumnScaler(inputCols=["size"], kind="minmax"),
        LogisticClassifier(
            inputCols=["size"], categoryCols=["kind"], cost=3.0, threshold=0.4
        ),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/plan")
    df = spark.createDataFrame(rows)
    Pipeline.load(f"{tmp_path}/plan").fit(df).save(f"{tmp_path}/model")
    actual = (
        PipelineModel.load(f"{tmp_path}/model")
        .transform(df)
        .toPandas()
        .sort_values("id")
    )

    x = (
        rows[["size"]]
        .fillna(rows["size"].median())
        .join(bf.indicators(rows, rows, ["kind"], True))
    )
    scaled = bf.fit_scaler(x)(x)
    expected = bf.predict_proba(
        bf.logistic(scaled, rows.label, 1 + 2 * rows.label.to_numpy()), scaled
    )
    bf.assert_close([actual.probability, actual.prediction], [expected, expected > 0.4])
    bf.assert_close(actual["size"], bf.fit_scaler(x, "minmax")(x)["size"])


def test_stages_can_be_tuned(spark):
    estimator = LeastSquaresRegressor(inputCols=["size"], labelCol="score")
    grid = [{estimator.categoryCols: columns} for columns in ([], ["kind"])]
    evaluator = RegressionEvaluator(labelCol="score")
    tuner = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator
    )
    best_model = tuner.fit(spark.createDataFrame(make_synthetic_rows())).bestModel
    assert list(best_model.state.categories) == ["kind"]
