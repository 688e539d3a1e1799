"""Connected components of a large graph, by turning its links into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.sources.store import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of ``links`` (columns ``a`` and ``b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours to the smallest
    one it knows, then its smaller ones. Links that are null or lead to the same node are ignored. Each
    round is written to the shared folder, and only a count and a checksum come to the driver.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = materialize(spark, edges, "links"), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        far = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")
        )
        edges, before = materialize(spark, near.distinct(), "links"), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
