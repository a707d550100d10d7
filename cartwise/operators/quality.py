"""Fact-table quality checks.

Duplicates count (customer, product, day) groups with more than one row, with
nulls grouping together; orphans are facts whose product is not in the catalog,
a null product included.  The full report computes all four checks from one
scan of the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import CATALOG_ROWS, bounded_broadcast

ERROR, WARNING = "ERROR", "WARNING"
CHECKS = [
    ("negative_prices", ERROR),
    ("null_customers", WARNING),
    ("duplicates", WARNING),
    ("orphans", ERROR),
]


def _one(count_df: DataFrame, severity: str) -> DataFrame:
    return count_df.select(F.col("n").cast("long").alias("records_affected"), F.lit(severity).alias("severity"))


def negative_prices(facts: DataFrame) -> DataFrame:
    """Rows with ``total_price < 0`` (zero and null pass)."""
    return _one(facts.agg(F.count_if(F.col("total_price") < 0).alias("n")), ERROR)


def null_customers(facts: DataFrame) -> DataFrame:
    """Rows with no customer."""
    return _one(facts.agg(F.count_if(F.col("customer_id").isNull()).alias("n")), WARNING)


def duplicate_groups(facts: DataFrame) -> DataFrame:
    """Number of (customer, product, day) groups holding two or more rows."""
    groups = facts.groupBy("customer_id", "product_id", "time_id").agg(F.count(F.lit(1)).alias("c"))
    return _one(groups.agg(F.count_if(F.col("c") > 1).alias("n")), WARNING)


def orphans(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rows whose product is missing from the catalog; a null product counts."""
    missing = facts.select("product_id").join(products.select("product_id").distinct(), "product_id", "left_anti")
    return _one(missing.agg(F.count(F.lit(1)).alias("n")), ERROR)


def quality_report(facts: DataFrame, products: DataFrame) -> DataFrame:
    """One row per failed check: ``rule_name, table_name, records_affected, severity``.

    All four checks come from one scan of the facts: each line is flagged as an
    orphan against the catalog ids (broadcast when their count is within the
    catalog bound), lines are grouped by (customer, product, day) with map-side
    combining, and one final aggregate counts negatives, missing customers,
    duplicate groups and orphans.
    """
    known = bounded_broadcast(products.select("product_id").distinct().withColumn("_known", F.lit(True)),
                              CATALOG_ROWS)
    flagged = facts.select("customer_id", "product_id", "time_id", "total_price").join(known, "product_id", "left")
    groups = flagged.groupBy("customer_id", "product_id", "time_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("total_price") < 0).alias("_neg"),
        F.count_if(F.col("_known").isNull()).alias("_orphans"),
    )
    wide = groups.agg(
        F.sum("_neg").alias("negative_prices"),
        F.sum(F.when(F.col("customer_id").isNull(), F.col("_rows")).otherwise(0)).alias("null_customers"),
        F.count_if(F.col("_rows") > 1).alias("duplicates"),
        F.sum("_orphans").alias("orphans"),
    )
    long = wide.unpivot([], [c for c, _ in CHECKS], "rule_name", "records_affected")
    severity = F.create_map(*[x for c, s in CHECKS for x in (F.lit(c), F.lit(s))])
    return long.filter(F.col("records_affected") > 0).select(
        "rule_name", F.lit("fact_transactions").alias("table_name"),
        F.col("records_affected").cast("long").alias("records_affected"),
        severity[F.col("rule_name")].alias("severity"),
    )
