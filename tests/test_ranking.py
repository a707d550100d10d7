"""Ranks over a whole table whose range bounds are sampled."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwise.functions.ranking import global_rank


def test_ranks_of_a_large_wide_table_are_exact(spark):
    rows = 60_000
    table = spark.range(rows).select(
        F.pmod(F.xxhash64("id"), F.lit(500)).alias("value"), "id", F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = global_rank(table, [F.col("value"), F.col("id")], "rank").toPandas()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    ranked = ranked.sort_values(["value", "id"])
    assert ranked["rank"].tolist() == list(range(1, rows + 1))
