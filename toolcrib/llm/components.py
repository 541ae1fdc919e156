"""Connected components of a graph of any size, as joins and grouped minima.

Edges are rewired in turns: first every node hands its larger neighbours to its smallest one,
then every node hands itself and its smaller neighbours to the smallest. Chains halve in each
turn, so few turns are needed, and the graph ends as stars around the smallest nodes. Each turn
is written to the shared checkpoint folder, where a lost executor can't take it along.

A node may have very many larger neighbours, up to a third of the graph. They are handed over only
while the node has a smaller neighbour itself, and such nodes get few soon. Their table is combined
before it is shuffled and meets the edges by its size: Spark sends a small one to all tasks, and
splits the largest groups otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.session import run_dir


def _least(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour."""
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node that has an edge.

    ``edges`` has two columns of the same integer type. Loops, repeated edges and nulls are
    ignored; a graph without edges has no rows.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    a, b = (F.col(c) for c in edges.columns)
    stars = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    seen = None
    for turn in range(100):
        path = f"{folder}/turn-{turn}"
        stars.write.parquet(path)
        stars = spark.read.schema(stars.schema).parquet(path)
        mark = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if mark == seen or not mark[0]:
            return stars.select("node", F.col("other").alias("component")).unionByName(
                stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        seen = mark
        moves = stars.select("other").distinct().join(_least(stars).withColumnRenamed("node", "other"), "other")
        large = (stars.join(moves, "other", "left").select("node", F.coalesce("least", "other").alias("other")).distinct())
        small = large.join(_least(large), "node")
        stars = (small.select("node", F.col("least").alias("other"))
                 .unionByName(small.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other")))
                 .distinct())
    raise RuntimeError("the components did not settle")
