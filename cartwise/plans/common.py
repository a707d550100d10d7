"""Shared inputs of the jobs: typed feed rows, resolved carts and mined rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import mining
from cartwise.sources.feed import member_item_lines, parse_purchases
from cartwise.sources.tables import read_table

# Rule thresholds used by the served recommendations and the reports.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.3


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows, one per ``seq``, with reject reasons."""
    return parse_purchases(read_table(spark, data_dir, "purchase_lines"))


def visit_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                min_confidence: float = MIN_CONFIDENCE, materialize: bool = True,
                loaded_before: str | None = None) -> DataFrame:
    """Rules mined from visit baskets of the fact table (the served rules).

    ``loaded_before`` leaves out facts that were loaded on that day or later.

    The basket sets feed three aggregates (basket count, item counts, pair
    counts), so they are checkpointed once.  With ``materialize`` the rules are
    checkpointed too, so the several consumers of one job read them instead of
    re-mining.
    """
    sets = visit_sets(spark, data_dir, loaded_before)
    rules = mining.rules_from_sets(sets, min_support, min_confidence, materialize=checkpointed)
    return checkpointed(rules) if materialize else rules


def visit_sets(spark: SparkSession, data_dir: str, loaded_before: str | None = None) -> DataFrame:
    """The item set of every visit (customer and day), checkpointed."""
    facts = read_table(spark, data_dir, "fact_transactions")
    if loaded_before is not None:
        facts = facts.filter(F.col("load_date") < F.lit(str(loaded_before)).cast("timestamp_ntz"))
    lines = mining.visit_lines(facts, read_table(spark, data_dir, "products"))
    return checkpointed(mining.basket_sets(lines, ["customer_id", "time_id"]))


def served_rules(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    """The rules that recommendations use: the written rules table at ``rules_path``, or newly mined ones without it."""
    return spark.read.parquet(rules_path) if rules_path else visit_rules(spark, data_dir)


def customer_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                   min_confidence: float = MIN_CONFIDENCE, materialize: bool = True) -> DataFrame:
    """Rules mined from customer baskets of the raw feed (the report rules)."""
    lines = member_item_lines(purchases(spark, data_dir)).select("member_id", "item")
    sets = checkpointed(mining.basket_sets(lines, ["member_id"]))
    rules = mining.rules_from_sets(sets, min_support, min_confidence, materialize=checkpointed)
    return checkpointed(rules) if materialize else rules


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (``spark.checkpoint.dir``).

    Cuts the lineage, so a lost executor recomputes from the checkpoint files and
    not from the whole upstream plan; the checkpointed plan keeps its output
    partitioning, so consumers grouping on the same keys do not shuffle again.
    """
    from cartwise.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def resolved_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cart_id, product_id, item`` per cart line whose product is in the catalog.

    Repeated lines of a product stay: every consumer groups a cart into an item
    set (``collect_set``), which drops repeats during its own single shuffle, so
    a separate distinct would only add a shuffle.
    """
    products = read_table(spark, data_dir, "products").select("product_id", F.col("name").alias("item"))
    lines = read_table(spark, data_dir, "cart_lines").filter(F.col("product_id").isNotNull())
    return lines.select("cart_id", "product_id").join(products, "product_id").select("cart_id", "product_id", "item")
