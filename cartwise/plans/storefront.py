"""Catalog, OLAP and data-quality jobs over the warehouse tables."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import catalog, olap, quality
from cartwise.session import run_dir
from cartwise.sources.sinks import write_table
from cartwise.sources.tables import read_table


def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 catalog products by id."""
    return catalog.list_products(read_table(spark, data_dir, "products"))


def products_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products ranked by purchase lines counted from the facts."""
    return catalog.products_by_popularity(read_table(spark, data_dir, "products"),
                                          read_table(spark, data_dir, "fact_transactions"))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct stored categories."""
    return catalog.distinct_categories(read_table(spark, data_dir, "products"))


def search_products(spark: SparkSession, data_dir: str, q: str = "milk") -> DataFrame:
    """Catalog products whose name contains ``q``, ignoring case."""
    return catalog.search_products(read_table(spark, data_dir, "products"), q)


def resolve_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of each submitted cart's distinct known products."""
    return catalog.resolve_cart_items(read_table(spark, data_dir, "cart_lines"), read_table(spark, data_dir, "products"))


def co_purchase_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored co-purchase edges from cart products to products outside the cart."""
    return catalog.co_purchase_lookup(read_table(spark, data_dir, "cart_lines"),
                                      read_table(spark, data_dir, "co_purchases"),
                                      read_table(spark, data_dir, "products"))


def co_purchase_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the stored co-purchase edges from the rules mined on visit baskets, and write them."""
    from cartwise.plans.common import visit_rules
    from cartwise.sources.sinks import write_table

    edges = catalog.co_purchase_edges(visit_rules(spark, data_dir), read_table(spark, data_dir, "products"))
    return write_table(edges, os.path.join(out_dir or run_dir(spark, "co_purchases"), "co_purchases"))


def olap_rollup(spark: SparkSession, data_dir: str, dimension: str = "category") -> DataFrame:
    """Sales, quantity and distinct customers per value of a fact column."""
    return olap.rollup(read_table(spark, data_dir, "fact_transactions"), dimension)


def olap_drilldown(spark: SparkSession, data_dir: str, category: str = "dairy") -> DataFrame:
    """Top ten product names by sales within one fact category."""
    return olap.drilldown(read_table(spark, data_dir, "fact_transactions"), read_table(spark, data_dir, "products"),
                          category)


def olap_slice_dice(spark: SparkSession, data_dir: str, group_by: str = "location",
                    filters: dict[str, list] | None = None) -> DataFrame:
    """Roll-up measures per ``group_by`` value over facts passing every filter."""
    chosen = filters if filters is not None else {
        "category": ["dairy", "bakery", "beverages"], "year": [2024], "customer_segment": ["Premium", "Regular"]}
    return olap.slice_dice(read_table(spark, data_dir, "fact_transactions"),
                           read_table(spark, data_dir, "customer_profiles"), group_by, chosen)


def sales_cube_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the stored sales cube, from which dashboards read every subtotal."""
    cube = olap.sales_cube(read_table(spark, data_dir, "fact_transactions"),
                           read_table(spark, data_dir, "customer_profiles"))
    return write_table(cube, os.path.join(out_dir or run_dir(spark, "sales_cube"), "sales_cube"))


def dq_negative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of facts with a negative total price."""
    return quality.negative_prices(read_table(spark, data_dir, "fact_transactions"))


def dq_null_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of facts with no customer."""
    return quality.null_customers(read_table(spark, data_dir, "fact_transactions"))


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of (customer, product, day) groups with more than one fact."""
    return quality.duplicate_groups(read_table(spark, data_dir, "fact_transactions"))


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of facts whose product is missing from the catalog."""
    return quality.orphans(read_table(spark, data_dir, "fact_transactions"), read_table(spark, data_dir, "products"))


def quality_check_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the four fact checks and append one log row per failed check, with the check time."""
    report = quality.quality_report(read_table(spark, data_dir, "fact_transactions"),
                                    read_table(spark, data_dir, "products"))
    checked_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    log = report.withColumn("check_date", F.lit(checked_at).cast("timestamp_ntz"))
    path = os.path.join(out_dir or run_dir(spark, "quality"), "data_quality_log")
    log.write.mode("append").parquet(path)
    return spark.read.parquet(path).filter(F.col("check_date") == F.lit(checked_at).cast("timestamp_ntz")).select(
        "rule_name", "table_name", "records_affected", "severity")


# DuckDB oracles of the jobs above, over the raw tables.
LIST_PRODUCTS_SQL = """
SELECT product_id, name, category, price, img FROM products ORDER BY product_id LIMIT 50
"""

PRODUCTS_BY_POPULARITY_SQL = """
SELECT row_number() OVER (ORDER BY coalesce(n, 0) DESC, p.product_id) AS rank, p.product_id, name, category, price,
       coalesce(n, 0) AS total_purchases
FROM products p LEFT JOIN (SELECT product_id, count(*) AS n FROM fact_transactions GROUP BY product_id) f
  ON p.product_id = f.product_id
"""

DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT category FROM products WHERE category IS NOT NULL
"""

SEARCH_PRODUCTS_SQL = """
SELECT product_id, name, category, price, img FROM products WHERE contains(lower(name), 'milk')
"""

RESOLVE_CART_ITEMS_SQL = """
SELECT DISTINCT c.cart_id, p.product_id, p.name, p.category, p.price, p.img
FROM cart_lines c JOIN products p ON c.product_id = p.product_id
"""

CO_PURCHASE_LOOKUP_SQL = """
WITH cart AS (SELECT DISTINCT cart_id, product_id FROM cart_lines WHERE product_id IS NOT NULL)
SELECT c.cart_id, e.product_id, s.name AS source_name, e.recommended_product_id, t.name, t.price, t.category, t.img,
       e.match_percentage, e.users_bought
FROM cart c JOIN co_purchases e ON e.product_id = c.product_id
JOIN products s ON s.product_id = e.product_id
JOIN products t ON t.product_id = e.recommended_product_id
WHERE NOT EXISTS (SELECT 1 FROM cart c2 WHERE c2.cart_id = c.cart_id AND c2.product_id = e.recommended_product_id)
"""

OLAP_ROLLUP_SQL = """
SELECT category AS dimension_value, sum(total_price) AS total_sales, sum(quantity) AS total_quantity,
       count(DISTINCT customer_id) AS unique_customers
FROM fact_transactions GROUP BY category
"""

OLAP_DRILLDOWN_SQL = """
SELECT row_number() OVER (ORDER BY total_sales DESC NULLS LAST, name) AS rank, name, total_sales, total_quantity
FROM (SELECT p.name, sum(f.total_price) AS total_sales, sum(f.quantity) AS total_quantity
      FROM fact_transactions f JOIN products p ON f.product_id = p.product_id
      WHERE f.category = 'dairy' GROUP BY p.name)
ORDER BY rank LIMIT 10
"""

OLAP_SLICE_DICE_SQL = """
WITH prof AS ({latest_profiles})
SELECT pr.location AS dimension_value, sum(f.total_price) AS total_sales, sum(f.quantity) AS total_quantity,
       count(DISTINCT f.customer_id) AS unique_customers
FROM fact_transactions f LEFT JOIN prof pr ON f.customer_id = pr.customer_id
WHERE f.category IN ('dairy', 'bakery', 'beverages') AND f.time_id // 10000 = 2024
  AND pr.customer_segment IN ('Premium', 'Regular')
GROUP BY pr.location
"""

DQ_NEGATIVE_PRICES_SQL = """
SELECT count(*) FILTER (WHERE total_price < 0) AS records_affected, 'ERROR' AS severity FROM fact_transactions
"""

DQ_NULL_CUSTOMERS_SQL = """
SELECT count(*) FILTER (WHERE customer_id IS NULL) AS records_affected, 'WARNING' AS severity FROM fact_transactions
"""

DQ_DUPLICATES_SQL = """
SELECT count(*) AS records_affected, 'WARNING' AS severity FROM (
  SELECT customer_id, product_id, time_id FROM fact_transactions GROUP BY ALL HAVING count(*) > 1)
"""

DQ_ORPHANS_SQL = """
SELECT count(*) AS records_affected, 'ERROR' AS severity FROM fact_transactions f
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id)
"""

CO_PURCHASE_REFRESH_SQL = """
SELECT s.product_id, t.product_id AS recommended_product_id, floor(r.confidence * 100)::INTEGER AS match_percentage,
       r.users_bought
FROM ({rules}) r JOIN products s ON s.name = r.antecedent JOIN products t ON t.name = r.consequent
"""

QUALITY_CHECK_RUN_SQL = f"""
SELECT * FROM (
  SELECT 'negative_prices' AS rule_name, 'fact_transactions' AS table_name, records_affected, severity
  FROM ({DQ_NEGATIVE_PRICES_SQL})
  UNION ALL SELECT 'null_customers', 'fact_transactions', records_affected, severity FROM ({DQ_NULL_CUSTOMERS_SQL})
  UNION ALL SELECT 'duplicates', 'fact_transactions', records_affected, severity FROM ({DQ_DUPLICATES_SQL})
  UNION ALL SELECT 'orphans', 'fact_transactions', records_affected, severity FROM ({DQ_ORPHANS_SQL}))
WHERE records_affected > 0
"""

SALES_CUBE_SQL = """
WITH prof AS ({latest_profiles}),
f AS (SELECT strftime(strptime(time_id::VARCHAR, '%Y%m%d'), '%Y-%m') AS month, f.category, p.location, p.customer_segment,
             f.total_price, f.quantity, f.customer_id
      FROM fact_transactions f LEFT JOIN prof p ON p.customer_id = f.customer_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(location) = 0 THEN 'location' END,
                 CASE WHEN grouping(customer_segment) = 0 THEN 'customer_segment' END) AS grouped_by,
       month, category, location, customer_segment, sum(total_price) AS total_sales, sum(quantity) AS total_quantity,
       count(DISTINCT customer_id) AS unique_customers
FROM f GROUP BY CUBE (month, category, location, customer_segment)
"""


def oracle(name: str) -> str:
    """The DuckDB oracle of one catalog, OLAP or quality job."""
    from cartwise.plans.mining import rules_sql
    from cartwise.plans.warehouse import LATEST_PROFILES_SQL

    return {
        "co_purchase_refresh": CO_PURCHASE_REFRESH_SQL.format(rules=rules_sql()),
        "list_products": LIST_PRODUCTS_SQL, "products_by_popularity": PRODUCTS_BY_POPULARITY_SQL,
        "distinct_categories": DISTINCT_CATEGORIES_SQL, "search_products": SEARCH_PRODUCTS_SQL,
        "resolve_cart_items": RESOLVE_CART_ITEMS_SQL, "co_purchase_lookup": CO_PURCHASE_LOOKUP_SQL,
        "olap_rollup": OLAP_ROLLUP_SQL, "olap_drilldown": OLAP_DRILLDOWN_SQL,
        "olap_slice_dice": OLAP_SLICE_DICE_SQL.format(latest_profiles=LATEST_PROFILES_SQL),
        "sales_cube_refresh": SALES_CUBE_SQL.format(latest_profiles=LATEST_PROFILES_SQL),
        "dq_negative_prices": DQ_NEGATIVE_PRICES_SQL, "dq_null_customers": DQ_NULL_CUSTOMERS_SQL,
        "dq_duplicates": DQ_DUPLICATES_SQL, "dq_orphans": DQ_ORPHANS_SQL, "quality_check_run": QUALITY_CHECK_RUN_SQL,
    }[name]
