"""Rule-mining jobs: baskets, frequent items, pairs, rules and the rules table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import mining, recommend
from cartwise.plans.common import (MIN_CONFIDENCE, MIN_SUPPORT, checkpointed, customer_rules, purchases, visit_rules,
                                   visit_sets)
from cartwise.session import run_dir
from cartwise.sources.feed import PURCHASES_SQL, member_item_lines
from cartwise.sources.sinks import write_table
from cartwise.sources.tables import read_table

# Rules over visit baskets, as DuckDB SQL over the raw tables (a test oracle).
VISIT_RULES_SQL = """
WITH lines AS (
  SELECT f.customer_id, f.time_id, p.name AS item
  FROM fact_transactions f JOIN products p ON f.product_id = p.product_id
  WHERE f.customer_id IS NOT NULL AND {facts}),
sets AS (SELECT DISTINCT customer_id, time_id, item FROM lines),
n AS (SELECT count(*)::DOUBLE AS n FROM (SELECT DISTINCT customer_id, time_id FROM lines)),
items AS (SELECT item, count(*) AS c FROM sets GROUP BY item),
freq AS (SELECT item, c FROM items, n WHERE c >= {min_support} * n.n),
fs AS (SELECT s.* FROM sets s JOIN freq USING (item)),
pairs AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS pc
  FROM fs a JOIN fs b ON a.customer_id = b.customer_id AND a.time_id = b.time_id AND a.item <> b.item
  GROUP BY 1, 2)
SELECT antecedent, consequent, pc AS users_bought, pc / n.n AS support,
       pc::DOUBLE / fa.c AS confidence, (pc::DOUBLE / fa.c) / (fb.c / n.n) AS lift
FROM pairs JOIN freq fa ON fa.item = antecedent JOIN freq fb ON fb.item = consequent, n
WHERE pc::DOUBLE / fa.c >= {min_confidence}
"""

# Rules over customer baskets of the typed feed (a test oracle).
CUSTOMER_RULES_SQL = """
WITH typed AS ({purchases}),
lines AS (SELECT DISTINCT member_id, item FROM typed
          WHERE member_id IS NOT NULL AND item IS NOT NULL),
n AS (SELECT count(DISTINCT member_id)::DOUBLE AS n FROM lines),
items AS (SELECT item, count(*) AS c FROM lines GROUP BY item),
freq AS (SELECT item, c FROM items, n WHERE c >= 0.01 * n.n),
fs AS (SELECT l.* FROM lines l JOIN freq USING (item)),
pairs AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS pc
  FROM fs a JOIN fs b ON a.member_id = b.member_id AND a.item <> b.item GROUP BY 1, 2)
SELECT antecedent, consequent, pc AS users_bought, pc / n.n AS support,
       pc::DOUBLE / fa.c AS confidence, (pc::DOUBLE / fa.c) / (fb.c / n.n) AS lift
FROM pairs JOIN freq fa ON fa.item = antecedent JOIN freq fb ON fb.item = consequent, n
WHERE pc::DOUBLE / fa.c >= 0.3
"""

# Visit baskets of the fact table (a test oracle).
BASKETS_BY_VISIT_SQL = """
SELECT f.customer_id, f.time_id, list_sort(list_distinct(list(p.name))) AS items,
       len(list_distinct(list(p.name))) AS n_items, count(*) AS n_lines
FROM fact_transactions f JOIN products p ON f.product_id = p.product_id
WHERE f.customer_id IS NOT NULL
GROUP BY f.customer_id, f.time_id
"""

# Customer baskets of the typed feed (a test oracle).
BASKETS_BY_CUSTOMER_SQL = """
WITH typed AS ({purchases})
SELECT member_id, list_sort(list_distinct(list(item))) AS items, len(list_distinct(list(item))) AS n_items,
       count(*) AS n_lines
FROM typed WHERE member_id IS NOT NULL AND item IS NOT NULL GROUP BY member_id
"""

# Frequent items of the visit baskets (a test oracle).
FREQUENT_ITEMS_SQL = """
WITH sets AS (
  SELECT DISTINCT f.customer_id, f.time_id, p.name AS item
  FROM fact_transactions f JOIN products p ON f.product_id = p.product_id WHERE f.customer_id IS NOT NULL),
n AS (SELECT count(*)::DOUBLE AS n FROM (SELECT DISTINCT customer_id, time_id FROM sets))
SELECT item, count(*) AS basket_count, count(*) / any_value(n.n) AS support
FROM sets, n GROUP BY item HAVING count(*) >= 0.01 * any_value(n.n)
"""

# Pair counts of frequent items over visit baskets (a test oracle).
PAIR_COUNTS_SQL = """
WITH sets AS (
  SELECT DISTINCT f.customer_id, f.time_id, p.name AS item
  FROM fact_transactions f JOIN products p ON f.product_id = p.product_id WHERE f.customer_id IS NOT NULL),
n AS (SELECT count(*)::DOUBLE AS n FROM (SELECT DISTINCT customer_id, time_id FROM sets)),
freq AS (SELECT item FROM sets, n GROUP BY item HAVING count(*) >= 0.01 * any_value(n.n)),
fs AS (SELECT s.* FROM sets s JOIN freq USING (item))
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_count
FROM fs a JOIN fs b ON a.customer_id = b.customer_id AND a.time_id = b.time_id AND a.item < b.item
GROUP BY 1, 2
"""

TOP_RULES_SQL = """
SELECT rank, antecedent, consequent, users_bought, support, confidence, lift,
       CASE WHEN lift > 1.5 THEN 'strong' WHEN lift > 1 THEN 'moderate' ELSE 'negative' END AS lift_label
FROM (SELECT *, row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) AS rank FROM ({rules}))
WHERE rank <= 10
"""

ALSO_BOUGHT_SQL = """
SELECT antecedent, rank, consequent, confidence_pct, lift, users_bought FROM (
  SELECT antecedent, consequent, 100 * confidence AS confidence_pct, lift, users_bought,
         row_number() OVER (PARTITION BY antecedent ORDER BY confidence DESC, consequent) AS rank
  FROM ({rules}))
WHERE rank <= 4
"""


def baskets_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names per customer visit (customer, day), with set size and line count."""
    return mining.visit_baskets(read_table(spark, data_dir, "fact_transactions"),
                                read_table(spark, data_dir, "products"))


def baskets_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per loyalty member over all dates of the raw feed."""
    return mining.customer_baskets(member_item_lines(purchases(spark, data_dir)))


def _visit_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = mining.visit_lines(read_table(spark, data_dir, "fact_transactions"),
                               read_table(spark, data_dir, "products"))
    return mining.basket_sets(lines, ["customer_id", "time_id"])


def frequent_items(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Items contained in at least ``min_support`` of the visit baskets."""
    return mining.item_supports(_visit_sets(spark, data_dir), min_support)


def pair_counts(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Co-occurrence counts of frequent item pairs across visit baskets."""
    sets = _visit_sets(spark, data_dir)
    return mining.pair_counts_of(sets, mining.item_supports(sets, min_support))


def association_rules_by_customer(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                                  min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Pair rules over customer baskets of the raw feed (the report rules)."""
    return customer_rules(spark, data_dir, min_support, min_confidence, materialize=False)


def rule_mining_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Mine rules from visit baskets and write the rules table that serves recommendations."""
    out = out_dir or run_dir(spark, "rules")
    rules = visit_rules(spark, data_dir, min_support, min_confidence, materialize=False)
    return write_table(rules, os.path.join(out, "rules"))


def itemset_rule_mining_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Mine rules by which one or several items together suggest another, and write them as a table."""
    rules = mining.itemset_rules(visit_sets(spark, data_dir), min_support, min_confidence, materialize=checkpointed)
    return write_table(rules, os.path.join(out_dir or run_dir(spark, "itemset_rules"), "itemset_rules"))


def top_rules(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` served rules in rule order, ranked, with a lift label."""
    return mining.top_rules(visit_rules(spark, data_dir, materialize=False), k)


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the four items most often bought by the same customers."""
    return recommend.also_bought(customer_rules(spark, data_dir, materialize=False), 4)


def customer_rules_sql() -> str:
    """The customer-basket rules oracle."""
    return CUSTOMER_RULES_SQL.format(purchases=PURCHASES_SQL)


def rules_sql(min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE, facts: str = "true") -> str:
    """The visit-basket rules oracle with thresholds and a condition on the facts filled in."""
    return VISIT_RULES_SQL.format(min_support=min_support, min_confidence=min_confidence, facts=facts)


__all__ = [
    "baskets_by_visit", "baskets_by_customer", "frequent_items", "pair_counts",
    "association_rules_by_customer", "rule_mining_job", "itemset_rule_mining_job", "top_rules",
    "also_bought",
]


def oracle(name: str) -> str:
    """The DuckDB oracle of one mining job."""
    visit = rules_sql()
    return {
        "baskets_by_visit": BASKETS_BY_VISIT_SQL,
        "baskets_by_customer": BASKETS_BY_CUSTOMER_SQL.format(purchases=PURCHASES_SQL),
        "frequent_items": FREQUENT_ITEMS_SQL,
        "pair_counts": PAIR_COUNTS_SQL,
        "association_rules_by_customer": customer_rules_sql(),
        "rule_mining_job": visit,
        "top_rules": TOP_RULES_SQL.format(rules=visit),
        "also_bought": ALSO_BOUGHT_SQL.format(rules=customer_rules_sql()),
    }[name]
