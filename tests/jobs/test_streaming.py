"""Tests that streams recover after a restart without losing or duplicating rows."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from statistics import fmean, stdev

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyfit.sources.tables import TRIAL_VISITS, to_ddl_schema
from tallyfit.streaming.sink import StreamTable
from tallyfit.streaming.trials import get_totals_table, trial_stream_monitor


def test_keyed_table_ignores_replayed_batches_and_merges_parts(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = StreamTable(spark, str(tmp_path), "key bigint, n bigint", sum_by_key)
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 2, 4):
        table.add(spark.range(0, 2, 1, 1).selectExpr("id AS key", "1L AS n"), batch_id)
    assert sorted(table.read().collect()) == [(0, 5), (1, 5)]
    assert len(table.read().inputFiles()) == 2


def test_append_table_compacts_and_deletes_only_its_own_parts(spark, tmp_path):
    def write_batches(batch_ids):
        table = StreamTable(spark, str(tmp_path), "id bigint", retention_seconds=0)
        for batch_id in batch_ids:
            table.add(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        return table

    write_batches([0])
    [existing_part] = (tmp_path / "parts").iterdir()
    table = write_batches(range(1, 9))
    assert sorted(row.id for row in table.read().collect()) == list(range(9))
    assert existing_part.exists() and len(list((tmp_path / "parts").iterdir())) == 3
    assert [marker.name for marker in (tmp_path / "pointer").glob("[0-9]*")] == ["9"]


def test_monitor_handles_crash_late_data_and_duplicates(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path / "in [1]")
    output_dir = str(tmp_path / "out")

    def append_visits(*visits):
        rows = [
            (
                visit_id,
                1,
                "A",
                "web",
                *[datetime(2025, 1, day, tzinfo=timezone.utc)] * 2,
                spend,
                True,
            )
            for visit_id, day, spend in visits
        ]
        df = spark.createDataFrame(rows, to_ddl_schema(TRIAL_VISITS.columns)).coalesce(
            1
        )
        df.write.mode("append").parquet(f"{data_dir}/trial_visits.parquet")

    def add_and_crash(table, rows, batch_id, original_add=StreamTable.add):
        original_add(table, rows, batch_id)
        raise RuntimeError("stopped between the write and the stream's own commit")

    spends = [1e9 + 0.25, 1e9 + 0.5, 1e9 + 1]
    append_visits((1, 20, spends[0]), (1, 20, spends[0]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamTable, "add", add_and_crash)
        trial_stream_monitor(spark, data_dir, output_dir)
    append_visits(
        (1, 20, spends[0]), (2, 20, spends[1]), (3, 2, spends[2]), (4, 1, None)
    )
    actual = (
        trial_stream_monitor(spark, data_dir, output_dir).orderBy("visit_day").collect()
    )
    assert [row[2:] for row in actual] == [
        (date(2025, 1, 1), 1, 1, 1, 0, None, None),
        (date(2025, 1, 2), 1, 2, 2, 1, spends[2], None),
        (
            date(2025, 1, 20),
            2,
            4,
            4,
            3,
            pytest.approx(fmean(spends)),
            pytest.approx(stdev(spends)),
        ),
    ]


def test_table_is_readable_while_stream_is_running(spark, data_dir, tmp_path):
    table = get_totals_table(spark, str(tmp_path))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            trial_stream_monitor, spark, data_dir, str(tmp_path), interval="1 second"
        )
        while not future.done() and table.read().isEmpty():
            time.sleep(0.2)
        [query] = spark.streams.active
        query.processAllAvailable()
        query.stop()
        assert future.result().count() == table.read().count()
