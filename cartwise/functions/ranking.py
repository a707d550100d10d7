"""Distributed global ranking and size-checked broadcasts.

A window with an ``orderBy`` but no ``partitionBy`` runs in a single task.  For
ranks over whole tables (new product ids, frequency scores) we instead
range-partition, number rows inside each partition, and add the row counts of
the partitions before it.  Only one row per partition is combined centrally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

# monotonically_increasing_id() puts the partition index above bit 33.
_POSITION_BITS = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number over the whole table in ``order``.

    ``order`` must be a total order (end it with a unique key) so the result is
    deterministic and survives recomputation after an executor loss.

    The sorted table is written to the shared folder with each row's partition and
    position.  Partition sizes and ranks both come from these files; range bounds are
    sampled, so a second pass over the query could deal the rows out differently.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = write_table(tagged, run_dir(spark, "ranked"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + position + 1).cast("long"))
        .drop("_part", "_mid", "_offset")
    )


# Row bounds under which lookup tables are broadcast by hint.
LOOKUP_ROWS = 100_000
CATALOG_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_ROWS) -> DataFrame:
    """Hint a broadcast only when the table has at most ``max_rows`` rows.

    Meant for lookup and dimension tables whose row count is cheap to read; a
    larger table is returned unchanged, and Spark picks a shuffle join for it.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def exact_quantiles(df: DataFrame, col: str, probabilities: list[float], tiebreak: list[str] | None = None) -> DataFrame:
    """One row with ``edges``: exact quantiles of ``col`` with linear interpolation.

    For ``n`` non-null values sorted ascending, quantile ``p`` lies at position
    ``h = (n - 1) p``: ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])``
    (0-based), the same definition as ``percentile``.  Instead of gathering every
    distinct value into one task, the values are ranked with :func:`global_rank`
    and only the ``2 * len(probabilities)`` order statistics are picked out.
    ``tiebreak`` names unique key columns appended to the sort, so that many
    equal values (a hot value) are split across range partitions.
    """
    keys = list(tiebreak or [])
    values = df.select(F.col(col).cast("double").alias("_v"), *keys).filter(F.col("_v").isNotNull())
    n = values.agg(F.count(F.lit(1)).alias("_n"))
    wanted = n.select("_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("_i", "_p"))
    wanted = wanted.withColumn("_h", (F.col("_n") - 1) * F.col("_p")).withColumn(
        "_lo", F.floor("_h").cast("long") + 1).withColumn("_hi", F.ceil("_h").cast("long") + 1)
    positions = wanted.select(F.explode(F.array("_lo", "_hi")).alias("_r")).distinct()
    ranked = global_rank(values, [F.col("_v"), *[F.col(k) for k in keys]], "_r")
    picked = ranked.join(F.broadcast(positions), "_r")
    lo = picked.select(F.col("_r").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(F.col("_r").alias("_hi"), F.col("_v").alias("_vhi"))
    edges = (
        F.broadcast(wanted).join(lo, "_lo").join(hi, "_hi")
        .select("_i", (F.col("_vlo") + (F.col("_h") - (F.col("_lo") - 1)) * (F.col("_vhi") - F.col("_vlo"))).alias("e"))
    )
    return edges.agg(F.transform(F.array_sort(F.collect_list(F.struct("_i", "e"))), lambda s: s["e"]).alias("edges"))
