"""Rounding, guarded ratios and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_up(col: Column | str, digits: int) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d`` on doubles: halves go up, the same in every engine."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.floor(c.cast("double") * scale + 0.5) / scale


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def equal_width_histogram(
    values: DataFrame, value_col: str, bins: int, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Equal-width bins from min to max per group, the last bin closed.

    Bin ``b`` (1..bins) covers ``[lo + (b-1) w, lo + b w)`` with ``w = (hi - lo) / bins``;
    the maximum falls in the last bin, and when ``lo = hi`` every value goes to bin 1.
    Every bin is returned, empty ones with count 0, together with the group mean.
    Only per-group scalars and per-bin counts are shuffled.
    """
    g = list(group_cols)
    x = F.col(value_col).cast("double")
    stats = values.groupBy(*g).agg(
        F.min(x).alias("_lo"), F.max(x).alias("_hi"), F.avg(x).alias("mean"), F.count(x).alias("_n")
    ).filter(F.col("_n") > 0)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = (
        values.join(stats, g, "inner") if g else values.crossJoin(stats)
    ).filter(x.isNotNull())
    bin_expr = F.when(
        F.col("_hi") > F.col("_lo"),
        F.least(F.floor((x - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)),
    ).otherwise(F.lit(1))
    counts = binned.groupBy(*g, bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*g, "_lo", "_hi", "mean", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, [*g, "bin"], "left")
        .select(
            *g,
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_start"),
            (F.col("_lo") + F.col("bin") * width).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            F.col("mean"),
        )
    )
