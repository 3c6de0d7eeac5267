"""Connected components of a graph given as links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.workspace import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """links: a and b (bigint). Returns id and component, the smallest id that can be reached, for each id in a link.

    Each round replaces every node by the smallest node next to it. At most half of the nodes of a component
    with links remain, so the rounds grow with the logarithm of its size. Every round is written to files.
    """
    edges = materialize(links.where("a != b").distinct(), spark, "component-links")
    both = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = both.withColumn("component", F.col("id"))
    while not edges.isEmpty():
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        least = ends.groupBy(F.col("e.a").alias("old")).agg(F.min("e.b").alias("new"))
        least = materialize(least.where("new < old"), spark, "component-steps")
        labels = labels.join(least, F.col("component") == F.col("old"), "left")
        labels = materialize(labels.select("id", F.coalesce("new", "component").alias("component")), spark, "component-labels")
        for end in ("a", "b"):
            edges = edges.join(least, F.col(end) == F.col("old"), "left").withColumn(end, F.coalesce("new", end)).drop("old", "new")
        edges = materialize(edges.where("a != b").distinct(), spark, "component-links")
    return labels
