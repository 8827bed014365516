"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from tallyfit.operators.joins import shuffle_join
from tallyfit.storage import Workspace


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, root)`` rows for edges ``(high, low)`` with ``high > low``.

    The root is the smallest node in its component and has no row of its own. Each iteration sets
    every node's parent to its smallest neighbour, shortcuts to the grandparent, and reattaches all
    other edges to the parents (Liu and Tarjan, 2019), until every component is a star. The edge
    count never grows. Both sides of every join are materialised, so Spark can split the skewed
    partition of a high-degree node.
    """
    edges = workspace.store(
        input_edges.select("high", "low").distinct().withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        parents = workspace.store(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        contracted_edges = workspace.store(_contract_edges(edges, parents))
        workspace.release(edges, parents)
        edges = contracted_edges
    return edges.selectExpr("high AS node", "low AS root")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    with_high_parent = shuffle_join(
        edges, parents.toDF("high", "high_parent"), ["high"]
    )
    with_parents = shuffle_join(
        with_high_parent, parents.toDF("low", "low_parent"), ["low"], "left"
    )
    endpoints = with_parents.selectExpr(
        "IF(low = high_parent, high, high_parent) AS one",
        "nvl(low_parent, low) AS other",
        "low != high_parent OR low_parent IS NOT NULL AS moved",
    )
    return (
        endpoints.filter("one != other")
        .groupBy(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        )
        .agg(F.max("moved").alias("moved"))
    )
