"""Connected components of a graph whose edges are rows, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (``a``, ``b``) the smallest node that it is connected with.

    Returns ``node`` and ``component``, without nodes that are the smallest of theirs. Each
    round links every node's larger neighbours, then its smaller ones, to the least of
    them, until only stars are left. A round's edges are written to the shared checkpoint folder.
    """
    spark = edges.sparkSession

    def written(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "components")
        frame.write.parquet(path)
        saved = spark.read.schema("a long, b long").parquet(path)
        return saved, tuple(saved.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    a, b = F.col("a"), F.col("b")
    edges, sign = written(edges.where(a != b).select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b")).distinct())
    while True:
        both = edges.union(edges.select(b, a))
        least = both.groupBy("a").agg(F.least(a, F.min("b")).alias("least"))
        edges = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        linked = edges.join(least, "a").where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b"))
        edges, new = written(linked.union(least).distinct())
        if new == sign:
            return edges.select(a.alias("node"), b.alias("component"))
        sign = new
