"""OLAP aggregations over the fact table: roll-up, drill-down, slice and dice.

The roll-up is a plain ``GROUP BY`` without subtotal rows.  Distinct-customer
counts cannot be summed upward, so every level is computed from the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.etl import latest_profiles

CUSTOMER_COLUMNS = ("age_group", "location", "customer_segment")
CALENDAR_COLUMNS = ("year", "month")


def _measures(customers: Column | None = None):
    """Sales, quantity and distinct customers; ``customers`` is their number if lines don't tell it."""
    return [
        F.sum("total_price").cast("decimal(28,2)").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        (F.countDistinct("customer_id") if customers is None else customers).alias("unique_customers"),
    ]


def rollup(facts: DataFrame, dimension: str = "category") -> DataFrame:
    """Sales, quantity and distinct customers per value of a fact column, by sales descending."""
    if dimension not in facts.columns:
        raise ValueError(f"unknown fact column {dimension!r}; expected one of {facts.columns}")
    return (
        facts.groupBy(F.col(dimension).cast("string").alias("dimension_value"))
        .agg(*_measures())
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("dimension_value").asc_nulls_first())
    )


def drilldown(facts: DataFrame, products: DataFrame, category: str, k: int = 10) -> DataFrame:
    """Within one fact category, the ``k`` product names with the highest sales."""
    sales = (
        facts.filter(F.col("category") == category)
        .join(products.select("product_id", "name"), "product_id")
        .groupBy("name")
        .agg(F.sum("total_price").cast("decimal(28,2)").alias("total_sales"),
             F.sum("quantity").cast("long").alias("total_quantity"))
    )
    order = [F.col("total_sales").desc_nulls_last(), F.col("name").asc()]
    top = sales.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "name", "total_sales", "total_quantity")


def slice_dice(facts: DataFrame, profiles: DataFrame, group_by: str = "category",
               filters: dict[str, list] | None = None) -> DataFrame:
    """Roll-up measures per ``group_by`` value over the facts passing every filter.

    Filters map a column (fact column, ``year``/``month`` of the fact day, or a
    customer column of the latest profile) to allowed values; null never passes.
    """
    filters = filters or {}
    wanted = set(filters) | {group_by}
    df = facts
    if wanted & set(CALENDAR_COLUMNS):
        df = df.withColumn("year", (F.col("time_id") / 10000).cast("int")).withColumn(
            "month", ((F.col("time_id") / 100).cast("int") % 100).cast("int"))
    fact_filters = {c: v for c, v in filters.items() if c not in CUSTOMER_COLUMNS}
    customer_filters = {c: v for c, v in filters.items() if c in CUSTOMER_COLUMNS}
    for col, allowed in fact_filters.items():
        if col not in df.columns:
            raise ValueError(f"unknown filter column {col!r}")
        df = df.filter(F.col(col).isin(list(allowed)))
    if wanted & set(CUSTOMER_COLUMNS):
        # Sales and quantity are sums, and customers are counted once each, so
        # the facts can be reduced per customer (and fact-side grouping column)
        # before the join: a customer with a huge share of facts moves few rows.
        fact_keys = ["customer_id"] + ([group_by] if group_by not in CUSTOMER_COLUMNS else [])
        reduced = df.groupBy(*fact_keys).agg(
            F.sum("total_price").alias("total_price"), F.sum("quantity").alias("quantity"))
        prof = latest_profiles(profiles).select("customer_id", *CUSTOMER_COLUMNS)
        df = reduced.join(prof, "customer_id", "left")
    for col, allowed in customer_filters.items():
        df = df.filter(F.col(col).isin(list(allowed)))
    if group_by not in df.columns:
        raise ValueError(f"unknown group column {group_by!r}")
    return (
        df.groupBy(F.col(group_by).cast("string").alias("dimension_value")).agg(*_measures())
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("dimension_value").asc_nulls_first())
    )


CUBE_DIMENSIONS = ("month", "category", "location", "customer_segment")


def sales_cube(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sales with all subtotals over month, category, location and customer segment.

    ``grouped_by`` names the dimensions of a row, so that a null among them is a value
    and elsewhere means "all".  Facts are first summed up per customer, month and category.

    Distinct customers don't add up over months and categories, but they do over locations and
    segments, as a customer has only one of each.  So for each way to group by month and
    category, one line of a customer is marked, and the marks are summed up like the sales.
    The 16 groupings then start from these sums and not from the lines of every customer.
    """
    day = F.col("time_id").cast("string")
    month = F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2))
    lines = facts.groupBy("customer_id", month.alias("month"), "category").agg(
        F.sum("total_price").alias("total_price"), F.sum("quantity").alias("quantity"))

    def first_line(*dimensions: str) -> Column:
        """1 for one line of each customer within the ``dimensions``, else 0."""
        of = Window.partitionBy("customer_id", *dimensions).orderBy(*[d for d in ("month", "category") if d not in dimensions])
        return (F.col("customer_id").isNotNull() & (F.row_number().over(of) == 1)).cast("long")

    marks = {"buyers": first_line(), "month_buyers": first_line("month"), "category_buyers": first_line("category"),
             "month_category_buyers": F.col("customer_id").isNotNull().cast("long")}
    profile = latest_profiles(profiles).select("customer_id", "location", "customer_segment")
    cells = lines.withColumns(marks).join(profile, "customer_id", "left").groupBy(*CUBE_DIMENSIONS).agg(
        *[F.sum(c).alias(c) for c in ("total_price", "quantity", *marks)])
    by_month, by_category = F.grouping("month") == 0, F.grouping("category") == 0
    customers = (F.when(by_month & by_category, F.sum("month_category_buyers")).when(by_month, F.sum("month_buyers"))
                 .when(by_category, F.sum("category_buyers")).otherwise(F.sum("buyers")))
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS])
    cube = cells.cube(*CUBE_DIMENSIONS).agg(names.alias("grouped_by"), *_measures(customers))
    return cube.select("grouped_by", *CUBE_DIMENSIONS, "total_sales", "total_quantity", "unique_customers")
