"""Score uploaded credit request files as they arrive.

Rerunning the job with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyfit.operators.relational import union_tables
from tallyfit.plans import job
from tallyfit.plans.credit.model import load_or_train_credit_model
from tallyfit.plans.credit.uploads import parse_requests, refused, extract_request_lines
from tallyfit.session import (
    run_concurrently,
    checkpoint_df,
    collect_scalar,
    compute_num_tasks,
)
from tallyfit.sources.outputs import new_scratch_location
from tallyfit.sources.tables import REQUEST_FILES
from tallyfit.streaming.arrivals import deduplicate_stream
from tallyfit.streaming.sink import StreamTable, run_stream

_BYTES_PER_TASK = 32 * 2**20
_STATUS_COUNT_COLUMNS = {
    "n_scored": "ok",
    "n_no_age": "no_age",
    "n_bad_shape": "bad_shape",
    "n_bad_number": "bad_number",
}


class UploadTables(NamedTuple):
    """The append-only output tables of :func:`credit_stream_score`, readable while it runs."""

    predictions: StreamTable
    refused: StreamTable
    ledger: StreamTable

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str) -> UploadTables:
        """Return the tables under a job's ``output_dir``."""
        schemas = {
            "predictions": "file_id bigint, line_no int, probability double, predicted_class int",
            "refused": "file_id bigint, line_no int, reason string, raw_line string",
            "ledger": "file_id bigint, file_name string, "
            + ", ".join(
                f"{name} bigint" for name in (*_STATUS_COUNT_COLUMNS, "n_class_1")
            ),
        }
        return cls(
            *(
                StreamTable(spark, f"{output_dir}/{name}", schemas[name])
                for name in cls._fields
            )
        )


def _build_file_summary(
    files: DataFrame, requests: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Count request statuses and class 1 predictions per file, including files with no lines."""
    status_counts = (
        count_if(col("status") == status).alias(name)
        for name, status in _STATUS_COUNT_COLUMNS.items()
    )
    events = union_tables(
        {"file": files, "line": requests, "prediction": predictions}, "event"
    )
    return events.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"),
        *status_counts,
        count_if(col("predicted_class") == 1).alias("n_class_1"),
    )


@job
def credit_stream_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate and score each uploaded file exactly once, and record its outcome in the ledger."""
    model = load_or_train_credit_model(spark, data_dir, model_dir)
    output_dir = output_dir or new_scratch_location(spark)
    tables = UploadTables.at(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch has one partition per state store, no matter how few files it contains.
        files = checkpoint_df(batch_df)
        num_tasks = compute_num_tasks(
            spark,
            collect_scalar(files, "sum(octet_length(body))") or 0,
            _BYTES_PER_TASK,
        )
        files = files.coalesce(num_tasks)
        requests = parse_requests(
            extract_request_lines(files).repartition(num_tasks, "file_id", "line_no")
        )
        scored = model.score(requests)
        predictions = checkpoint_df(
            scored.select("file_id", "line_no", "probability", "predicted_class")
        )
        run_concurrently(
            spark,
            lambda: tables.predictions.add(predictions, batch_id),
            lambda: tables.refused.add(refused(requests), batch_id),
        )
        # Write the ledger last so that it never lists a file whose predictions are missing.
        tables.ledger.add(_build_file_summary(files, requests, predictions), batch_id)

    uploads = REQUEST_FILES.stream(spark, data_dir, files_per_batch).drop("received_at")
    run_stream(
        deduplicate_stream(uploads, "file_id"), output_dir, process_batch, interval
    )
    return tables.ledger.read()
