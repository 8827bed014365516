"""Ingest uploaded CSV files of applications to score. Headers can differ between files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tallyfit.functions.columns import array_sql, nullify_non_finite
from tallyfit.operators.joins import shuffle_join
from tallyfit.operators.neighbours import knn_join
from tallyfit.plans import job
from tallyfit.plans.credit.preparation import KEY, NUM_NEIGHBOURS
from tallyfit.session import checkpoint_df, spread
from tallyfit.sources.delimited import UploadFormat
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import (
    APPLICANT_CATEGORICAL_COLUMNS,
    APPLICANT_COLUMNS,
    APPLICANT_NUMERIC_COLUMNS,
    CREDIT_APPLICATIONS,
    REQUEST_FILES,
)

# The defaults apply to string columns that are missing from an uploaded file.
REQUEST_FORMAT = UploadFormat(
    APPLICANT_COLUMNS,
    defaults={"employment": "<1", **dict.fromkeys(APPLICANT_CATEGORICAL_COLUMNS, "")},
    required=["age"],
)


def extract_request_lines(files: DataFrame) -> DataFrame:
    """Split uploaded files into unparsed lines."""
    return REQUEST_FORMAT.split(files, "file_id", "body")


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse lines into typed, checkpointed rows with a ``status`` and a unique ``request_no``."""
    numbered_df = lines.withColumn("request_no", monotonically_increasing_id())
    return checkpoint_df(REQUEST_FORMAT.parse(numbered_df))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, deduplicate and parse the lines of all uploads.

    Deduplication is done per line, so the same shuffle also distributes a large file across tasks.
    """
    files = REQUEST_FILES.read(spark, data_dir, ["file_id", "body"])
    return parse_requests(extract_request_lines(files).distinct())


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that can be scored."""
    return requests.filter("status = 'ok'").drop("status", "raw_line")


def refused(requests: DataFrame) -> DataFrame:
    """Return the raw lines of invalid requests, each with its rejection reason."""
    rejected_df = requests.filter("status != 'ok'")
    return rejected_df.selectExpr("file_id", "line_no", "status AS reason", "raw_line")


@job
def credit_request_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align uploaded files with the training schema and quarantine rows that cannot be scored."""
    requests = read_requests(spark, data_dir).drop("request_no")
    with publish(spark, output_dir) as run:
        run.export("refused", refused(requests))
        run.write_table("requests", filter_valid_requests(requests))
    return requests.drop("raw_line")


@job
def credit_nearest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest historical applications for each request, allowing for missing values.

    The distance is Euclidean over the numeric columns present in both rows, rescaled to all five.
    """
    requests = filter_valid_requests(read_requests(spark, data_dir)).withColumnRenamed(
        "request_no", "id"
    )
    history_df = spread(
        CREDIT_APPLICATIONS.read(spark, data_dir, [KEY, *APPLICANT_NUMERIC_COLUMNS]),
        reuse=True,
    )
    point_sql = f"{array_sql(APPLICANT_NUMERIC_COLUMNS)} AS point"
    neighbours_df = knn_join(
        requests.selectExpr("0 AS group", "id", point_sql),
        nullify_non_finite(history_df, APPLICANT_NUMERIC_COLUMNS).selectExpr(
            "0 AS group", f"{KEY} AS id", point_sql
        ),
        NUM_NEIGHBOURS,
    )
    return shuffle_join(requests, neighbours_df, ["id"]).selectExpr(
        "file_id",
        "line_no",
        "place",
        f"neighbour_id AS {KEY}",
        f"sqrt({len(APPLICANT_NUMERIC_COLUMNS)} * mean_square) AS distance",
        "n_shared",
    )
