"""Nearest-neighbour search over spectral readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.lsh import approximate_neighbours
from tallyfit.plans import job
from tallyfit.plans.spectra.components import usable_readings
from tallyfit.sources.outputs import publish

NUM_NEIGHBOURS = 5


@job
def spectra_similar_readings(
    spark: SparkSession,
    data_dir: str,
    recall: float = 0.95,
    output_dir: str | None = None,
) -> DataFrame:
    """Find each spectrum's five approximate nearest neighbours over all channels; report recall."""
    readings = usable_readings(spark, data_dir)
    neighbours = approximate_neighbours(
        readings, "reading_id", "absorbance", NUM_NEIGHBOURS, recall
    )
    with publish(spark, output_dir) as run:
        run.report(
            "search", {"recall": neighbours.recall, "n_tables": neighbours.n_tables}
        )
    return neighbours.rows.withColumnRenamed("id", "reading_id")
