"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import run_dir
from cartwise.sources.sinks import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (long ``a``, ``b``).

    Every node takes the smallest label among itself and its neighbours, then the
    label of that label, until none changes; the second step halves the distance
    that labels still have to go.  Each round is written to the shared folder.
    """
    spark = links.sparkSession
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = write_table(links.select(F.inline(ways)).distinct(), run_dir(spark, "links"))  # finds the links once, not for each way
    labels = write_table(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node"),
                         run_dir(spark, "labels"))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near.withColumnRenamed("a", "node"), "node") \
            .select("node", F.col("label").alias("old"), F.least("label", "near").alias("next"))
        target = labels.select(F.col("node").alias("next"), F.col("label").alias("further"))
        step = write_table(step.join(target, "next").select("node", "old", F.least("next", "further").alias("label")),
                           run_dir(spark, "labels"))
        labels = step.select("node", "label")
        if step.where("label < old").isEmpty():
            return labels.withColumnRenamed("label", "component")
