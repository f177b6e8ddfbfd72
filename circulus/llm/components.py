"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): every id of ``edges`` (a, b) with the smallest id it can reach.

    Each round points every id at its smallest neighbour, follows these
    pointers to their ends and contracts the edges accordingly.  At least half
    of the remaining ids vanish per round, so the rounds grow with the
    logarithm of the graph; rows per id are only ever counted and minimised,
    which combines before the shuffle, so an id with many edges is no problem.
    """
    spark = edges.sparkSession
    labels = None
    edges, _ = stage(spark, edges.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
                     .distinct(), "edges")
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        up = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")) \
            .select("id", F.least("id", "b").alias("root"))
        up, _ = stage(spark, up, "pointers")
        moved = True
        while moved:
            above = up.select(F.col("id").alias("root"), F.col("root").alias("top"))
            up, _ = stage(spark, up.join(above, "root").select("id", F.col("top").alias("root"),
                                                               (F.col("top") < F.col("root")).alias("moved")),
                          "pointers")
            moved = not up.where("moved").isEmpty()
            up = up.select("id", "root")
        if labels is None:
            labels = up.select("id", F.col("root").alias("component"))
        else:
            labels = labels.join(up.select(F.col("id").alias("component"), "root"), "component", "left") \
                .select("id", F.coalesce("root", "component").alias("component"))
        labels, _ = stage(spark, labels, "components")
        edges = edges.join(up.select(F.col("id").alias("a"), F.col("root").alias("ra")), "a") \
            .join(up.select(F.col("id").alias("b"), F.col("root").alias("rb")), "b") \
            .where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct()
        edges, _ = stage(spark, edges, "edges")
    return labels
