"""Read and write delimited text, from well-formed CSV files to possibly malformed raw lines.

Malformed raw lines are never dropped: every line gets a ``status``, and only ``'ok'`` lines get
typed values.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyfit.functions.columns import (
    ColumnLike,
    column,
    is_finite_sql,
    literal,
    quoted,
)
from tallyfit.functions.text import escape_regex, split_text
from tallyfit.operators.joins import Lookup
from tallyfit.session import checkpoint_df
from tallyfit.sources.records import decode_line, read_records

MISSING_MARKERS = ("", "NA", "NaN")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# RFC 4180 quoting without trimming, so that every string survives a round trip.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, keeping nulls and empty strings distinct."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path)


def write_lines(lines: DataFrame, header: str, path: str) -> None:
    """Write a column of preformatted lines to a new directory, starting each file with a header."""
    # The lower 33 bits of this ID are the row's position within its partition.
    is_first = monotonically_increasing_id() % 2**33 == 0
    output_df = lines.toDF("line").select(
        concat_ws("\n", when(is_first, header), "line")
    )
    if lines.isEmpty():
        output_df = lines.sparkSession.range(1).select(lit(header))
    output_df.write.option("maxRecordsPerFile", 0).text(path)


def csv_field(text: ColumnLike, separator: str = ",") -> Column:
    """Format a value as a CSV field, quoting it only if needed. Null becomes an empty field."""
    text = coalesce(column(text).cast("string"), lit(""))
    escaped = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(rf'["\r\n{escape_regex(separator)}]'), escaped).otherwise(
        text
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on a malformed row or header mismatch."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.options(
        **_LOSSLESS_CSV_OPTIONS,
        # Only string columns can contain line breaks, and multiLine makes files unsplittable.
        multiLine=any(field.dataType.typeName() == "string" for field in struct),
        # With a null marker that never occurs, an unquoted empty field is null and "" stays empty.
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    ).csv(path, schema=struct)


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    separator: str = ",",
    encoding: str = "UTF-8",
    multiline: bool = False,
    positions: bool = False,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read delimited files with headers, returning a ``status`` and typed values for each record.

    Fields are matched to ``columns`` by name using each file's own header, so column order may
    vary. Without ``columns``, an extra pass infers which of the first file's columns are numeric.
    Quoting follows RFC 4180, and values listed in ``missing`` become null. Blank lines and
    repeated headers are skipped. The statuses are those of :func:`cast_fields`, plus
    ``'no_<column>'`` for records in a file whose header lacks a column.

    Files are always splittable. Quoted line breaks require ``multiline``, which costs a second
    pass; without it, the lines of such a record are rejected as ``'bad_shape'``. If ``positions``
    is also set, the output starts with the record location columns from :func:`read_records`.
    """
    if multiline:
        lines = read_records(spark, path, separator, encoding)
        header_candidates = lines.filter("record_no = 0").withColumn(
            "position", col("line_no")
        )
    elif positions:
        raise ValueError("positions are known only with multiline")
    else:
        metadata_cols = ("_metadata.file_path", "_metadata.file_block_start")
        line = decode_line(encoding).alias("line")
        lines = spark.read.text(path).select(*metadata_cols, line).filter("line != ''")
        position = monotonically_increasing_id()
        header_candidates = lines.filter("file_block_start = 0").withColumn(
            "position", position
        )
    headers = checkpoint_df(
        header_candidates.groupBy("file_path")
        .agg(min_by("line", "position").alias("header"))
        .withColumn("names", split_csv("header", separator))
    )
    column_names = list(
        columns or headers.agg(min_by("names", "file_path")).first()[0] or ()
    )
    field_indices = (
        array_position("names", name).cast("int") - 1 for name in column_names
    )
    layouts = headers.withColumns(
        {"width": size("names"), "source": array(*field_indices)}
    )
    passthrough_cols = (
        "width",
        "source",
        *(("file_path", "record_no", "line_no") if positions else ()),
    )
    records = (
        Lookup(layouts.drop("names"), ["file_path"])
        .attach(lines)
        .filter("line != header")
        .select(*passthrough_cols, split_csv("line", separator).alias("fields"))
        .withColumn("fields", _reorder_fields(len(column_names)))
    )
    column_types = columns or _infer_column_types(records, column_names, missing)
    parsed_df = cast_fields(
        records,
        column_types,
        _missing_column_status(column_names, column_names),
        strict_flags=True,
        missing=missing,
    )
    return parsed_df.toDF("_width", "_source", *parsed_df.columns[2:]).drop(
        "_width", "_source"
    )


def read_whitespace_delimited(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read whitespace-delimited files and cast their fields with :func:`cast_fields`.

    ``columns`` lists the header's names in order; lines equal to the header are skipped.
    """
    lines = spark.read.text(path).select(split_whitespace("value").alias("fields"))
    header = f"array({', '.join(map(literal, columns))})"
    return cast_fields(
        lines.filter(f"size(fields) > 0 AND fields != {header}"), columns
    )


def split_whitespace(line: ColumnLike) -> Column:
    """Split a line on runs of ASCII whitespace, dropping empty tokens."""
    return array_remove(F.split(column(line), r"\s+"), "")


def split_quoted(line: ColumnLike, separator: str) -> Column:
    """Split on a single-character separator outside double quotes and strip the quotes.

    Returns null for a line with an unclosed quote.
    """
    line = column(line)
    sep_regex = escape_regex(separator)
    quote = lit('"')
    # Fast path: most lines have no separator inside quotes and need only a plain split.
    is_plain = line.rlike(rf'\A[^"]*+(?:"[^"{sep_regex}]*+"[^"]*+)*+\z')
    is_balanced = (octet_length(line) - octet_length(replace(line, quote))) % 2 == 0
    field_regex = lit(rf'\G((?:[^"{sep_regex}]++|"[^"]*+")*+){sep_regex}')
    fields = regexp_extract_all(concat(line, lit(separator)), field_regex, 1)
    return when(is_plain, split_text(replace(line, quote), separator)).when(
        is_balanced, transform(fields, lambda text: replace(text, quote))
    )


def split_csv(line: ColumnLike, separator: str) -> Column:
    """Split a CSV record whose fields are either unquoted or quoted with inner quotes doubled.

    Returns null for a record with any other quoting.
    """
    sep_regex = escape_regex(separator)
    quote = lit('"')
    terminated_line = concat(column(line), lit(separator))
    field_regex = rf'(?:"[^"]*+")++|[^"{sep_regex}]*+'

    def unquote(text: Column) -> Column:
        inner = replace(substring(text, lit(2), length(text) - 2), lit('""'), quote)
        return when(text.startswith('"'), inner).otherwise(text)

    fields = regexp_extract_all(
        terminated_line, lit(rf"\G({field_regex}){sep_regex}"), 1
    )
    return when(
        terminated_line.rlike(rf"\A(?:(?:{field_regex}){sep_regex})++\z"),
        transform(fields, unquote),
    )


def cast_fields(
    lines: DataFrame,
    columns: Mapping[str, str],
    refusal: Column | None = None,
    trim_numbers: bool = False,
    strict_flags: bool = False,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace the ``fields`` array with a ``status`` column and one typed column per field.

    The status is the first that applies: the caller's rejection reason ``refusal``,
    ``'bad_shape'`` for a wrong field count, ``'bad_number'`` for a ``double`` that is not a finite
    decimal number, ``'bad_value'`` for a field of another type that Spark cannot cast, otherwise
    ``'ok'``. Without ``strict_flags``, a ``boolean`` other than ``TRUE`` or ``FALSE`` becomes null
    and the line is not rejected.
    """
    passthrough_cols = [quoted(name) for name in lines.columns if name != "fields"]
    value_exprs = []
    numeric_fields = []
    cast_failures = ["false"]
    for i, (name, dtype) in enumerate(columns.items()):
        value = f"get(fields, {i})"
        if dtype == "double":
            numeric_fields.append(f"trim({value})" if trim_numbers else value)
            value = f"get(_numbers, {len(numeric_fields) - 1})"
        elif dtype == "boolean" and not strict_flags:
            value = f"CASE {value} WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END"
        elif dtype != "string":
            cast_failures.append(
                f"{value} IS NOT NULL AND try_cast({value} AS {dtype}) IS NULL"
            )
            value = f"try_cast({value} AS {dtype})"
        value_exprs.append(f"{value} AS {quoted(name)}")
    finite_count_sql = f"size(filter(_numbers, x -> {is_finite_sql('x')}))"
    # Given only these characters, Spark's cast accepts only decimal numbers, so a single regex
    # check covers all numeric fields in the line.
    status = expr(
        f"""CASE WHEN array_size(fields) IS DISTINCT FROM {len(columns)} THEN 'bad_shape'
                 WHEN array_join(_digits, '') RLIKE '[^0-9eE+.-]'
                   OR {finite_count_sql} < size(array_compact(_digits))
                 THEN 'bad_number'
                 WHEN {" OR ".join(cast_failures)} THEN 'bad_value' ELSE 'ok' END"""
    )
    normalized_fields = expr(
        f"transform(fields, x -> {_null_if_missing_sql('x', missing)})"
    )
    return (
        lines.withColumn("fields", normalized_fields)
        .withColumn(
            "_digits", expr(f"array({', '.join(numeric_fields)})").cast("array<string>")
        )
        .withColumn("_numbers", expr("transform(_digits, x -> try_cast(x AS double))"))
        .withColumn("status", status if refusal is None else coalesce(refusal, status))
        .withColumn("fields", expr("IF(status = 'ok', fields, NULL)"))
        .withColumn("_numbers", expr("IF(status = 'ok', _numbers, NULL)"))
        .selectExpr(*passthrough_cols, "status", *value_exprs)
    )


@dataclass(frozen=True)
class UploadFormat:
    """Parser for whole, unquoted CSV files stored in a column, with headers that vary by file.

    Unknown columns are dropped, and missing columns are filled with their default or null. If a
    file lacks a required column, all its lines get the status ``'no_<column>'``.
    """

    columns: Mapping[str, str]
    defaults: Mapping[str, str]
    required: Sequence[str] = ()

    def split(self, files: DataFrame, key: str, body: str) -> DataFrame:
        """Explode files into non-empty data lines, each with its header's width and indices."""
        text = regexp_replace(column(body), rf"\A{_BYTE_ORDER_MARK}", "")
        indices_sql = ", ".join(
            f"int(array_position(header, {literal(name)})) - 1" for name in self.columns
        )
        return (
            files.select(column(key), F.split(text, r"\r?\n").alias("lines"))
            .withColumn("header", split_text(expr("lines[0]"), ","))
            .selectExpr(
                quoted(key),
                "lines",
                "size(header) AS width",
                f"array({indices_sql}) AS source",
            )
            .selectExpr(
                quoted(key),
                "width",
                "source",
                "posexplode_outer(lines) AS (i, raw_line)",
            )
            .filter("i > 0 AND raw_line != ''")
            .selectExpr(quoted(key), "i + 1 AS line_no", "raw_line", "width", "source")
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the lines from :meth:`split` into a ``status`` and typed columns."""
        is_absent_sql = {
            name: f"source[{i}] < 0" for i, name in enumerate(self.columns)
        }
        fields_df = lines.withColumn("fields", split_text("raw_line", ","))
        parsed_df = cast_fields(
            fields_df.withColumn("fields", _reorder_fields(len(self.columns))),
            self.columns,
            refusal=_missing_column_status(list(self.columns), self.required),
            trim_numbers=True,
        )
        filled_cols = {
            name: expr(
                f"IF(status = 'ok' AND {is_absent_sql[name]}, {literal(value)}, {quoted(name)})"
            )
            for name, value in self.defaults.items()
        }
        return parsed_df.withColumns(filled_cols).drop("width", "source")


def _reorder_fields(num_columns: int) -> Column:
    """Reorder ``fields`` by the indices in ``source``; null if the field count is not ``width``."""
    fields_sql = ", ".join(f"get(fields, source[{i}])" for i in range(num_columns))
    return expr(f"IF(size(fields) = width, array({fields_sql}), NULL)").cast(
        "array<string>"
    )


def _missing_column_status(
    column_names: Sequence[str], required: Sequence[str]
) -> Column:
    """Return ``'no_<column>'`` for the first required column missing from ``source``, or null."""
    cases = (
        when(col("source")[column_names.index(name)] < 0, f"no_{name}")
        for name in required
    )
    return coalesce(*cases, lit(None))


def _infer_column_types(
    records: DataFrame, column_names: Sequence[str], missing: Sequence[str]
) -> dict[str, str]:
    """Infer the narrowest of ``bigint``, ``double`` and ``string`` that fits each column."""
    dtypes = ("bigint", "double", "string")
    value_sql = _null_if_missing_sql("value", missing)
    cases = " ".join(
        f"WHEN try_cast(value AS {dtypes[i]}) IS NOT NULL THEN {i}" for i in (0, 1)
    )
    values_df = records.select(posexplode("fields").alias("i", "value")).filter(
        f"{value_sql} IS NOT NULL"
    )
    dtype_indices = dict(
        values_df.groupBy("i").agg(expr(f"max(CASE {cases} ELSE 2 END)")).collect()
    )
    return {
        name: dtypes[dtype_indices.get(i, 2)] for i, name in enumerate(column_names)
    }


def _null_if_missing_sql(sql: str, missing: Sequence[str]) -> str:
    return f"IF({sql} IN ({', '.join(map(literal, [None, *missing]))}), NULL, {sql})"
