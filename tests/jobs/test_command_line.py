"""Tests for running training and scoring as separate CLI commands."""

import shutil
from pathlib import Path

import pytest

from tallyfit import cli
from tallyfit.sources.outputs import get_latest_run


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_all_jobs())


def test_scoring_requires_only_feed_and_saved_model(spark, sql, data_dir, tmp_path):
    model_dir, output_dir, feed_dir = (
        str(tmp_path / name) for name in ("model", "out", "feed")
    )
    feed_path = Path(data_dir) / "listing_feed.parquet"
    Path(feed_dir).mkdir()
    (shutil.copytree if feed_path.is_dir() else shutil.copyfile)(
        feed_path, Path(feed_dir) / feed_path.name
    )
    cli.main(["price_model_train", "--data-dir", data_dir, "--model-dir", model_dir])
    scoring_args = [
        "--data-dir",
        feed_dir,
        "--model-dir",
        model_dir,
        "--result-dir",
        output_dir,
    ]
    cli.main(["price_batch_score", *scoring_args])
    feed_ids = sql("SELECT DISTINCT feed_id FROM listing_feed")
    assert get_latest_run(spark, output_dir).read_table(
        "result"
    ).dropna().count() == len(feed_ids)
