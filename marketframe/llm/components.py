"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging, label: str = "links") -> DataFrame:
    """Each linked node with the smallest node it can reach: columns node and component.

    ``links`` has columns a and b.  Rounds of large-star and small-star hang every node below
    its smallest neighbour until only stars are left; a round keeps every component connected
    and never adds links.  The smallest neighbours are a written table, so the joins read
    plain shuffles, which Spark splits where one node has very many links.  Nodes without links
    are absent.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = staging.save(ends.distinct(), f"{label}-0")
    step = 0
    while not _only_stars(edges):
        step += 1
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy(F.col("node").alias("hub")).agg(F.min("other").alias("smallest"))
        least = staging.save(least.withColumn("smallest", F.least("hub", "smallest")), f"{label}-large-{step}")
        large = both.where("other > node").join(least, F.col("node") == F.col("hub"))
        large = staging.save(large.select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct(), f"{label}-mid-{step}")
        least = staging.save(
            large.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("smallest")), f"{label}-small-{step}"
        )
        moved = large.join(least, F.col("high") == F.col("hub")).where("low <> smallest").select("low", "smallest")
        small = moved.union(least.select("hub", "smallest")).toDF("high", "low").distinct()
        edges = staging.save(small, f"{label}-{step}")
        staging.drop(f"{label}-{step - 1}", f"{label}-large-{step}", f"{label}-mid-{step}", f"{label}-small-{step}")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs below one other node at most, and has then none below itself."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(
        edges.select("low", F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return not counts.agg(F.count_if(F.col("above") + F.col("below") > 1)).first()[0]
