"""Tests for reading delimited files and tables, and for publishing outputs atomically."""

import csv
import itertools
import math
import random
from collections import Counter
from datetime import datetime

import pytest

from tallyfit.operators import joins
from tallyfit.sources.delimited import (
    read_delimited,
    read_whitespace_delimited,
    split_quoted,
)
from tallyfit.sources.outputs import get_latest_run, publish
from tallyfit.sources.records import read_records
from tallyfit.sources.tables import Table
from tests.shuffles import get_shuffle_row_counts


def test_reads_delimited_file_with_explicit_or_inferred_schema(spark, tmp_path):
    path = tmp_path / "calls.csv"
    path.write_bytes(
        'name;emp.rate\n"a;é";1.5\nNA;NaN\n"say ""hi""";\n'.encode("latin-1")
    )
    expected = [("ok", "a;é", 1.5), ("ok", None, None), ("ok", 'say "hi"', None)]
    for schema in (None, {"name": "string", "emp.rate": "double"}):
        assert (
            read_delimited(spark, str(path), schema, ";", "ISO-8859-1").collect()
            == expected
        )


def test_columns_are_aligned_by_header_per_file(spark, tmp_path):
    files = {
        "a": "\ufeffx,y\r\n1,100\r\n\r\n",
        "b": 'y,extra,"x"\n700,?,7',
        "c": "x\n9\n",
        "d": "",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    actual = read_delimited(spark, str(tmp_path))
    assert actual.dtypes[1:] == [("x", "bigint"), ("y", "bigint")]
    assert set(actual.collect()) == {
        ("ok", 1, 100),
        ("ok", 7, 700),
        ("no_y", None, None),
    }


def test_malformed_records_get_error_status_and_null_values(spark, tmp_path):
    # These lines are deliberately corrupted.
    status_by_line = {
        "oops,2,true": "bad_number",
        "1,2.5,true": "bad_value",
        "1,2,maybe": "bad_value",
        "1,2": "bad_shape",
        "1,2,true,4": "bad_shape",
        '1,"2"3,true': "bad_shape",
    }
    (tmp_path / "a.csv").write_text(
        "\n".join(["x,n,on", "1.5,2,true", *status_by_line] * 300)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5_000)
    actual = read_delimited(
        session, str(tmp_path), {"x": "double", "n": "int", "on": "boolean"}
    )
    expected = [
        ("ok", 1.5, 2, True),
        *((status, None, None, None) for status in status_by_line.values()),
    ]
    assert Counter(actual.collect()) == Counter(expected * 300)


def test_quoted_line_breaks_require_multiline_mode(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'n,note\n1,"two\r\n""lines"""\n2,one\n3,"open\n4,last'
    )
    schema = {"n": "int", "note": "string"}
    malformed_row = ("bad_shape", None, None)
    remaining_rows = [("ok", 2, "one"), malformed_row, ("ok", 4, "last")]
    multiline_df = read_delimited(
        spark, str(tmp_path), schema, multiline=True, positions=True
    )
    sorted_rows = sorted(multiline_df.collect())
    assert [row[1:3] for row in sorted_rows] == [(1, 2), (2, 4), (3, 5), (3, 6)]
    assert [row[3:] for row in sorted_rows] == [
        ("ok", 1, 'two\r\n"lines"'),
        *remaining_rows,
    ]
    assert read_delimited(spark, str(tmp_path), schema).collect() == [
        malformed_row,
        malformed_row,
        *remaining_rows,
    ]


def test_reads_multiline_file_across_many_partitions(spark, tmp_path):
    rng = random.Random(1)
    path = tmp_path / "notes.csv"
    tokens = [
        "a",
        "é",
        " ",
        "\\",
        ";",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        '\n7;"x";y\n',
        "NA",
    ]
    with path.open("w", encoding="latin-1", newline="") as file:
        writer = csv.writer(file, delimiter=";")
        writer.writerow(["n", "first\nnote", "second"])
        for n in range(600):
            sizes = (3_000 if n == 300 else rng.randrange(6) for _ in range(2))
            writer.writerow(
                [n, *("".join(rng.choices(tokens, k=size)) for size in sizes)]
            )
            file.write({100: "\n", 200: '-1;a 5" nail;\n'}.get(n, ""))
    with path.open(encoding="latin-1", newline="") as file:
        reader, expected, line_number = csv.reader(file, delimiter=";"), [], 1
        for fields in reader:
            values = (
                ["bad_shape", None, None, None] if "-1" in fields else ["ok", *fields]
            )
            expected += [(len(expected), line_number, *values)] if fields else []
            line_number = reader.line_num + 1

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_500)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    options = {"multiline": True, "positions": True, "missing": ()}
    schema = dict.fromkeys(expected[0][3:], "string")
    actual = read_delimited(session, str(path), schema, ";", "ISO-8859-1", **options)
    assert session.read.text(str(path)).rdd.getNumPartitions() > 15
    assert sorted(row[1:] for row in actual.collect()) == expected[1:]


def test_only_records_at_split_boundaries_are_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2**20)
    records = [f'{n},"first\nsecond, {n}"' for n in range(3_000)]
    (tmp_path / "a.csv").write_text("\n".join(records))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    actual = read_records(session, str(tmp_path))
    assert 0 < sum(get_shuffle_row_counts(actual)) < 30
    expected = [(n, 2 * n + 1, record) for n, record in enumerate(records)]
    assert sorted(row[1:] for row in actual.collect()) == expected


@pytest.mark.parametrize("batch_rows", [1, 4, 10_000])
def test_edge_case_records_parse_independently_of_batch_size(
    spark, tmp_path, batch_rows
):
    # Synthetic data with duplicate records, blank lines, empty fields and an unterminated quote.
    text = b'"n",x\n1,"a\nb"\n1,"a\nb"\n\n\r\n,"\n\n"\r\n,\n2,"c\nd","open\n\n3,e\n'
    for name, content in {"a": text, "b": text, "empty": b""}.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    expected_head = [
        (0, 1, '"n",x'),
        (1, 2, '1,"a\nb"'),
        (2, 4, '1,"a\nb"'),
        (3, 8, ',"\n\n"'),
    ]
    expected_tail = [(4, 11, ","), (5, 12, '2,"c'), (5, 13, 'd","open'), (5, 15, "3,e")]
    actual = read_records(session, str(tmp_path)).collect()
    assert sorted(row[1:] for row in actual) == sorted(
        (expected_head + expected_tail) * 2
    )


def test_reads_whitespace_delimited_file(spark, tmp_path):
    path = tmp_path / "births.txt"
    path.write_text("age\tearly\n 30 \t TRUE\r\n\nNA maybe\n3kg FALSE\n30\n")
    assert read_whitespace_delimited(
        spark, str(path), {"age": "double", "early": "boolean"}
    ).collect() == [
        ("ok", 30.0, True),
        ("ok", None, None),
        ("bad_number", None, None),
        ("bad_shape", None, None),
    ]


def test_splits_quoted_fields(spark):
    long_line = 'a"' * 100_000
    fields_by_line = {
        'a;"b;c"d;;""': ["a", "b;cd", "", ""],
        'a;"b': None,
        "": [""],
        long_line: ["a" * 100_000],
    }
    df = spark.createDataFrame(list(zip(fields_by_line)), "line string")
    assert df.select(split_quoted("line", ";")).collect() == list(
        zip(fields_by_line.values())
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é", "\0", "﻿", "NaN"]
    strings = [
        None,
        *sorted({"".join(parts) for parts in itertools.product(alphabet, repeat=3)}),
    ]
    numbers = itertools.cycle([None, 0.1 + 0.2, -math.inf, math.inf, 5e-324])
    timestamp = datetime(2025, 1, 2, 3, 4, 5, 678901)
    rows = [(i, text, next(numbers), timestamp, text) for i, text in enumerate(strings)]
    df = spark.createDataFrame(
        rows, "id int, a string, x double, at timestamp, b string"
    )
    with publish(spark, str(tmp_path)) as run:
        assert sorted(run.write_csv("rows", df).collect()) == rows


def test_table_read_raises_on_missing_required_column(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "things.parquet"))
    table = Table("things", {"id": "bigint", "price": "double"})
    assert table.read(spark, str(tmp_path), ["id"]).count() == 1
    with pytest.raises(ValueError, match="price"):
        table.read(spark, str(tmp_path))


def test_only_completed_runs_are_visible(spark, tmp_path):
    location = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, location)
    with publish(spark, location) as run:
        run.write_json("state", {"version": 1, "undefined": math.nan})
    with pytest.raises(Exception, match="stopped"), publish(spark, location) as run:
        run.write_json("state", {"version": 2})
        run.export("rows", spark.range(1).selectExpr("string(raise_error('stopped'))"))
    assert get_latest_run(spark, location).read_json("state") == {
        "version": 1,
        "undefined": None,
    }
    with publish(spark, location) as run:
        run.write_json("state", {"version": 3})
    assert get_latest_run(spark, location).read_json("state") == {"version": 3}


def test_export_disambiguates_feature_names_differing_only_in_case(spark, tmp_path):
    with publish(spark, str(tmp_path)) as run:
        run.export("features", spark.range(1), {"city_NYC": "1", "city_nyc": "0"})
    assert run.read_csv("features", "city_NYC int, city_nyc_ int").collect() == [(1, 0)]
