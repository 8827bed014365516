"""Deduplication of streaming records."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyfit.functions.columns import column


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null column ``key``, with no watermark or state expiry.

    Spark's streaming deduplication shuffles every row, so a heavily duplicated key would skew a
    single task. Duplicates within an Arrow batch are therefore dropped before the shuffle, which
    built-in functions cannot do on a stream. Only the key column is sent to Python for this.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        return pa.array(~keys.to_pandas().duplicated())

    prefiltered = stream.where(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(column(key))
    )
    return prefiltered.dropDuplicates([key])
