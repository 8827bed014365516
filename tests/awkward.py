"""A multi-file copy of the input tables with missing values, skew, duplicates and malformed text.

All the malformed text here is synthetic test data.
"""

from __future__ import annotations

import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_NON_NULL_COLUMNS = {"file_name", "line_no", "raw_line", "received_at", "ledger_month"}
_TABLES_WITH_DUPLICATES = (
    "listings",
    "listing_feed",
    "request_files",
    "car_adverts",
    "trial_visits",
)
_OTHER_TABLES = (
    "credit_applications",
    "campaign_lines",
    "birth_lines",
    "wine_samples",
    "milk_spectra",
    "unit_ledger",
    "lineitem",
)
_CAMPAIGN_LINE_TEMPLATE = '{};"{}";"single";"none";"no";"no";"no";"phone";"may";"mon";9;1;999;0;"";1;93;-4;1;5e3;{}'
_DIRTY_VALUES = {
    "neighbourhood": [
        "",
        " ",
        'a "b", c',
        "line\nbreak",
        "cr\r\nlf\r",
        "é",
        "é",
        "\\",
    ],
    "host_since": [
        "2019-02-30",
        "2019-4-8",
        " 2019-04-08",
        "13/1/2020",
        "2020-03-08 02:30:00",
    ],
    "host_response_rate": [
        "1e2%",
        "%5%",
        "Infinity",
        "0x10",
        "5d",
        "\t5",
        "-.5",
        "1e999",
    ],
    "mileage": ["1,2,3", " 12", "١٢", "9" * 19, "12\n"],
    "description": ["", " ", "!!!!", "🙂sea🙂seasea!!", "unused  used"],
    "body": [
        "",
        "\n5",
        "age",
        "﻿age,age,other\r\n30,x,y\r\n\r\n 4e1 ,,\r\nNA,,\n1,2\n ,,",
        "duration\n12\n",
        "purpose,age,credit_amount\nunseen,inf,1\nnew car,200,NaN",
    ],
}
_DIRTY_LINES = {
    "campaign_lines": [
        _CAMPAIGN_LINE_TEMPLATE.format(*fields).encode("latin-1")
        for fields in [
            (30, "a;é", '"yes"'),
            ('"31"', "NA", ""),
            (" 3", "x", "no"),
            (3, '"', "no"),
        ]
    ],
    "birth_lines": [
        " \t\r",
        "1 2",
        "20 NA NaN 1 0 1 4e1 NA 3000 1 true\r",
        "1d " * 11,
        "NA " * 11,
    ],
}


def write_dirty_copy(source: Path, target: Path) -> None:
    """Write a dirty copy of the source tables. The output is deterministic for a given source."""
    groups_file = "property_groups.parquet"
    pq.write_table(pq.read_table(source / groups_file), target / groups_file)
    for table_name in (*_TABLES_WITH_DUPLICATES, *_OTHER_TABLES):
        table, rng = pq.read_table(source / f"{table_name}.parquet"), random.Random(
            table_name
        )
        rows = table.to_pylist()
        if table_name in _TABLES_WITH_DUPLICATES:
            rows = list({row[table.column_names[0]]: row for row in rows}.values())
        _inject_missing_values(rows, table.schema, rng)
        _inject_dirty_values(rows, table_name, rng)
        if table_name in _TABLES_WITH_DUPLICATES:
            rows += [rows[0]] * (len(rows) // 2) + rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        (target / f"{table_name}.parquet").mkdir()
        for part in range(2):
            part_table = pa.Table.from_pylist(rows[part::2], table.schema)
            pq.write_table(
                part_table, target / f"{table_name}.parquet" / f"part-{part}.parquet"
            )


def _inject_missing_values(
    rows: list[dict], schema: pa.Schema, rng: random.Random
) -> None:
    for field in schema:
        if field.name.endswith(("_id", "orderkey")) or field.name in _NON_NULL_COLUMNS:
            continue
        missing_values = (
            [None, nan, inf, -inf] if field.type == pa.float64() else [None] * 3
        )
        for row, value in zip(
            rng.sample(rows, len(missing_values)), missing_values, strict=True
        ):
            row[field.name] = value


def _inject_dirty_values(rows: list[dict], table_name: str, rng: random.Random) -> None:
    if table_name == "listings":
        for row in rows[::3]:
            row["neighbourhood"] = "Everywhere"
    if table_name == "credit_applications":
        numeric_columns = [
            "duration",
            "credit_amount",
            "installment_commitment",
            "existing_credits",
            "age",
        ]
        for row in rows[:12]:
            row.update(rows[20], application_id=row["application_id"], risk_class=1)
        rows[30].update(dict.fromkeys([*numeric_columns, "employment"]))
    for column, values in (
        _DIRTY_VALUES | {"raw_line": _DIRTY_LINES.get(table_name, [])}
    ).items():
        if column in rows[0]:
            for row, value in zip(
                rng.sample(rows[1:], len(values)), values, strict=True
            ):
                row[column] = value
