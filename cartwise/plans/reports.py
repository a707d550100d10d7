"""Report jobs: exploratory statistics of the feed, rule analytics, holdout and dashboard series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.dates import time_id
from cartwise.operators import explore, mining, olap, rule_stats
from cartwise.operators import recommend as rec
from cartwise.plans.common import checkpointed, customer_rules, purchases, resolved_cart_items, visit_rules
from cartwise.session import run_dir
from cartwise.sources.feed import member_item_lines, valid_purchases
from cartwise.sources.sinks import write_tables
from cartwise.sources.tables import read_table

HOLDOUT_CUTOFF = "2024-07-01"


def _customer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.customer_baskets(member_item_lines(purchases(spark, data_dir)))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of purchase lines, distinct items and customer baskets in the feed."""
    return explore.dataset_summary(member_item_lines(purchases(spark, data_dir)))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of customer basket size in lines."""
    return explore.basket_size_histogram(_customer_baskets(spark, data_dir))


def basket_size_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of customer basket size at 200 points."""
    return explore.basket_size_density(_customer_baskets(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty items with the most purchase lines."""
    return explore.top_items(purchases(spark, data_dir))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchase lines per weekday."""
    return explore.weekday_activity(valid_purchases(purchases(spark, data_dir)))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchase lines per calendar month."""
    return explore.monthly_trend(valid_purchases(purchases(spark, data_dir)))


def monthly_cart_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, active members and their mean line count."""
    return explore.monthly_cart_size(valid_purchases(purchases(spark, data_dir)))


def rule_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of confidence and lift of the report rules."""
    return rule_stats.rule_histograms(customer_rules(spark, data_dir))


def rule_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rules per confidence and lift band."""
    return rule_stats.rule_bands(customer_rules(spark, data_dir))


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall statistics and rating of the report rules."""
    return rule_stats.rule_summary(customer_rules(spark, data_dir))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of report rules surviving each confidence threshold."""
    return rule_stats.rule_threshold_sweep(customer_rules(spark, data_dir))


def item_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with the largest summed confidence over the report rules."""
    return rule_stats.item_importance(customer_rules(spark, data_dir))


def rule_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected network of the top fifty report rules."""
    return rule_stats.rule_network(customer_rules(spark, data_dir))


def recommendation_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-rule flow from the three antecedents with the most report rules."""
    return rule_stats.recommendation_flow(customer_rules(spark, data_dir))


def recommendation_holdout(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF,
                           min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Hide-one-item evaluation of rules mined before ``cutoff`` on baskets from ``cutoff`` on."""
    cut = time_id(F.lit(_dt.date.fromisoformat(cutoff)))
    facts = read_table(spark, data_dir, "fact_transactions")
    products = read_table(spark, data_dir, "products")
    lines = mining.visit_lines(facts, products)
    train = checkpointed(mining.basket_sets(lines.filter(F.col("time_id") < cut), ["customer_id", "time_id"]))
    rules = mining.rules_from_sets(train, min_support, min_confidence, materialize=checkpointed)
    test = mining.basket_sets(lines.filter(F.col("time_id") >= cut), ["customer_id", "time_id"]).filter(
        F.size("items") >= 2)
    catalog = products.agg(F.countDistinct("name").alias("_catalog"))
    return rule_stats.holdout_confusion(test, rules, catalog)


def dashboard_feed(spark: SparkSession, data_dir: str, clusters: DataFrame | None = None,
                   k: int = 3) -> DataFrame:
    """Long-format dashboard series: per cart top confidences and support-lift points;
    overall top categories by sales and the customer clusters.

    Rows: ``cart_id`` (null for overall series), ``series``, ``rank``, ``label``, ``x``, ``y``.
    ``clusters`` defaults to the K-Means profiles with ``k`` clusters (x = mean
    spend, y = size).
    """
    if clusters is None:
        from cartwise.plans.customers import cluster_profiles

        clusters = cluster_profiles(spark, data_dir, k=k)
    recs = rec.recommend(resolved_cart_items(spark, data_dir), visit_rules(spark, data_dir), 10)
    conf = recs.filter(F.col("rank") <= 5).select(
        "cart_id", F.lit("top_confidence").alias("series"), "rank", F.col("item").alias("label"),
        F.col("rank").cast("double").alias("x"), F.col("confidence_pct").alias("y"))
    points = recs.select(
        "cart_id", F.lit("support_lift").alias("series"), "rank", F.col("item").alias("label"),
        (F.col("support") * 100).alias("x"), F.col("lift").alias("y"))
    cats = olap.rollup(read_table(spark, data_dir, "fact_transactions"), "category").filter(
        F.col("dimension_value").isNotNull())
    w = Window.orderBy(F.col("total_sales").desc(), F.col("dimension_value").asc())
    ranked = cats.orderBy(F.col("total_sales").desc(), F.col("dimension_value").asc()).limit(10).withColumn(
        "rank", F.row_number().over(w))
    overall = ranked.select(
        F.lit(None).cast("long").alias("cart_id"), F.lit("top_categories").alias("series"), "rank",
        F.col("dimension_value").alias("label"), F.col("rank").cast("double").alias("x"),
        F.col("total_sales").cast("double").alias("y"))
    six = overall.filter(F.col("rank") <= 6).withColumn("series", F.lit("category_share"))
    out = conf.unionByName(points).unionByName(overall).unionByName(six)
    out = out.unionByName(clusters.select(
        F.lit(None).cast("long").alias("cart_id"), F.lit("clusters").alias("series"),
        (F.col("cluster") + 1).alias("rank"), F.col("segment").alias("label"),
        F.col("avg_spent").alias("x"), F.col("size").cast("double").alias("y")))
    return out.withColumn("rank", F.col("rank").cast("int"))


def report_tables_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every exploratory and rule report table in one run; returns an index of the tables.

    The typed feed and the report rules are materialized once and shared by all
    tables of the run.
    """
    out = out_dir or run_dir(spark, "reports")
    typed = checkpointed(purchases(spark, data_dir))
    valid = valid_purchases(typed)
    baskets = mining.customer_baskets(member_item_lines(typed))
    sets = checkpointed(mining.basket_sets(member_item_lines(typed).select("member_id", "item"), ["member_id"]))
    rules = checkpointed(mining.rules_from_sets(sets, materialize=checkpointed))
    tables = {
        "dataset_summary": explore.dataset_summary(member_item_lines(typed)),
        "basket_size_histogram": explore.basket_size_histogram(baskets),
        "basket_size_density": explore.basket_size_density(baskets),
        "top_items": explore.top_items(typed),
        "weekday_activity": explore.weekday_activity(valid),
        "monthly_trend": explore.monthly_trend(valid),
        "monthly_cart_size": explore.monthly_cart_size(valid),
        "association_rules": rules,
        "top_rules": mining.top_rules(rules, 100),
        "rule_histograms": rule_stats.rule_histograms(rules),
        "rule_bands": rule_stats.rule_bands(rules),
        "rule_summary": rule_stats.rule_summary(rules),
        "rule_threshold_sweep": rule_stats.rule_threshold_sweep(rules),
        "item_importance": rule_stats.item_importance(rules),
        "rule_network": rule_stats.rule_network(rules),
        "recommendation_flow": rule_stats.recommendation_flow(rules),
        "also_bought": rec.also_bought(rules, 4),
    }
    written = write_tables(tables, out, parallel=8)
    index = [(name, path, rows) for name, (path, rows) in written.items()]
    return spark.createDataFrame(index, "table string, path string, rows long")


# DuckDB oracles of the jobs above.  ``{purchases}`` is the typed-feed oracle and
# ``{rules}`` the report-rules oracle.
DATASET_SUMMARY_SQL = """
WITH typed AS ({purchases})
SELECT count(*) AS lines, count(DISTINCT item) AS distinct_items, count(DISTINCT member_id) AS customer_baskets
FROM typed WHERE member_id IS NOT NULL AND item IS NOT NULL
"""

CUSTOMER_BASKET_SIZES_SQL = """
SELECT member_id, count(*)::DOUBLE AS x FROM ({purchases}) WHERE member_id IS NOT NULL AND item IS NOT NULL
GROUP BY member_id
"""

HISTOGRAM_SQL = """
WITH v AS ({values}),
st AS (SELECT series, min(x) AS lo, max(x) AS hi, avg(x) AS mean FROM v GROUP BY series),
b AS (SELECT v.series, CASE WHEN hi > lo THEN least(floor((x - lo) / ((hi - lo) / {bins}.0))::INTEGER + 1, {bins})
                            ELSE 1 END AS bin FROM v JOIN st ON st.series = v.series),
c AS (SELECT series, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT st.*, unnest(range(1, {bins} + 1)) AS bin FROM st)
SELECT g.series, g.bin, lo + (g.bin - 1) * ((hi - lo) / {bins}.0) AS bin_start, lo + g.bin * ((hi - lo) / {bins}.0) AS bin_end,
       coalesce(c.n, 0) AS count, mean
FROM g LEFT JOIN c ON c.series = g.series AND c.bin = g.bin
"""

BASKET_SIZE_HISTOGRAM_SQL = """
SELECT bin, bin_start, bin_end, count FROM ({histogram})
"""

BASKET_SIZE_DENSITY_SQL = """
WITH b AS ({sizes}),
st AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM b),
h AS (SELECT *, sd * pow(n::DOUBLE, -0.2) AS h FROM st WHERE n >= 2 AND hi > lo),
s AS (SELECT x, count(*) AS c FROM b GROUP BY x),
g AS (SELECT unnest(range(0, 200)) AS point)
SELECT point, lo + point * (hi - lo) / 199.0 AS x,
       sum(c * exp(-0.5 * ((lo + point * (hi - lo) / 199.0 - s.x) / h) ^ 2)) / sqrt(2 * pi()) / (n * h) AS density
FROM g, h, s GROUP BY point, lo, hi, n, h
"""

TOP_ITEMS_SQL = """
SELECT row_number() OVER (ORDER BY lines DESC, item) AS rank, item, lines FROM (
  SELECT item, count(*) AS lines FROM ({purchases}) WHERE item IS NOT NULL GROUP BY item)
ORDER BY rank LIMIT 20
"""

WEEKDAY_ACTIVITY_SQL = """
WITH d AS (SELECT isodow(purchase_date) AS day_index, count(*) AS lines FROM ({purchases})
           WHERE reject_reason IS NULL GROUP BY 1),
days AS (SELECT * FROM (VALUES (1, 'Monday', false), (2, 'Tuesday', false), (3, 'Wednesday', false),
                               (4, 'Thursday', false), (5, 'Friday', false), (6, 'Saturday', true),
                               (7, 'Sunday', true)) t(day_index, day_name, is_weekend))
SELECT days.day_index, day_name, coalesce(lines, 0) AS lines, is_weekend FROM days LEFT JOIN d
  ON d.day_index = days.day_index
"""

MONTHLY_TREND_SQL = """
SELECT strftime(purchase_date, '%Y-%m') AS label, year(purchase_date) AS year, month(purchase_date) AS month,
       count(*) AS lines
FROM ({purchases}) WHERE reject_reason IS NULL GROUP BY ALL
"""

MONTHLY_CART_SIZE_SQL = """
SELECT label, count(*) AS active_members, avg(n) AS avg_lines FROM (
  SELECT strftime(purchase_date, '%Y-%m') AS label, member_id, count(*) AS n FROM ({purchases})
  WHERE reject_reason IS NULL GROUP BY ALL)
GROUP BY label
"""

TOP_RULES_RANKED_SQL = """
SELECT *, row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) AS rule_rank FROM ({rules})
"""

RULE_HISTOGRAMS_SQL = """
WITH r AS ({ranked})
SELECT 'top_confidence' AS series, confidence AS x FROM r WHERE rule_rank <= 100
UNION ALL SELECT 'top_lift', lift FROM r WHERE rule_rank <= 100
UNION ALL SELECT 'all_lift', lift FROM r
"""

RULE_BANDS_SQL = """
WITH r AS ({rules}),
t AS (
  SELECT 'conf3' AS scheme, CASE WHEN confidence >= 0.7 THEN '0.7' WHEN confidence >= 0.4 THEN '0.4' ELSE '0.0' END AS band
  FROM r
  UNION ALL SELECT 'conf6', CASE WHEN confidence >= 0.8 THEN '0.8' WHEN confidence >= 0.7 THEN '0.7'
    WHEN confidence >= 0.6 THEN '0.6' WHEN confidence >= 0.5 THEN '0.5' WHEN confidence >= 0.4 THEN '0.4' ELSE '0.0' END
  FROM r
  UNION ALL SELECT 'conf4', CASE WHEN confidence >= 0.8 THEN '0.8' WHEN confidence >= 0.6 THEN '0.6'
    WHEN confidence >= 0.4 THEN '0.4' ELSE '0.0' END FROM r
  UNION ALL SELECT 'lift', CASE WHEN lift > 1.5 THEN 'strong' WHEN lift >= 1.0 THEN 'moderate' ELSE 'weak' END FROM r)
SELECT scheme, band, count(*) AS rules, count(*) / (SELECT count(*) FROM r)::DOUBLE AS share FROM t GROUP BY ALL
"""

RULE_SUMMARY_SQL = """
SELECT count(*) AS rules, avg(confidence) AS avg_confidence, avg(support) AS avg_support, avg(lift) AS avg_lift,
       count(*) FILTER (WHERE confidence >= 0.6 AND lift > 1.2) AS strong_rules,
       (count(*) FILTER (WHERE confidence >= 0.6 AND lift > 1.2))::DOUBLE / nullif(count(*), 0) AS strong_share,
       CASE WHEN avg(confidence) IS NULL THEN NULL WHEN avg(confidence) * 100 >= 80 THEN 'excellent'
            WHEN avg(confidence) * 100 >= 70 THEN 'very good' WHEN avg(confidence) * 100 >= 60 THEN 'good'
            WHEN avg(confidence) * 100 >= 50 THEN 'fair' ELSE 'needs improvement' END AS rating
FROM ({rules})
"""

RULE_THRESHOLD_SWEEP_SQL = """
WITH t AS (SELECT i / 20 AS threshold FROM range(2, 20) r(i))
SELECT threshold, count(r.confidence) AS rules_kept,
       count(r.confidence) / nullif((SELECT count(*) FROM ({rules})), 0)::DOUBLE AS rule_share
FROM t LEFT JOIN ({rules}) r ON r.confidence >= t.threshold GROUP BY threshold
"""

ITEM_IMPORTANCE_SQL = """
SELECT row_number() OVER (ORDER BY importance DESC, item) AS rank, item, importance FROM (
  SELECT item, sum(confidence) AS importance FROM (
    SELECT antecedent AS item, confidence FROM ({rules}) UNION ALL SELECT consequent, confidence FROM ({rules}))
  GROUP BY item)
ORDER BY rank LIMIT 10
"""

RULE_NETWORK_SQL = """
WITH r AS (SELECT * FROM ({ranked}) WHERE rule_rank <= 50),
e AS (SELECT least(antecedent, consequent) AS node_a, greatest(antecedent, consequent) AS node_b,
             arg_max(confidence, rule_rank) AS confidence, arg_max(lift, rule_rank) AS lift FROM r GROUP BY 1, 2),
d AS (SELECT node, count(*) AS degree FROM (SELECT node_a AS node FROM e UNION ALL SELECT node_b FROM e) GROUP BY node)
SELECT node_a, node_b, confidence, lift,
       CASE WHEN lift > 1.5 THEN 'strong' WHEN lift > 1.2 THEN 'medium' ELSE 'weak' END AS edge_class,
       da.degree AS degree_a, db.degree AS degree_b
FROM e JOIN d da ON da.node = e.node_a JOIN d db ON db.node = e.node_b
"""

RECOMMENDATION_FLOW_SQL = """
WITH ranked AS ({ranked}),
seeds AS (SELECT antecedent, row_number() OVER (ORDER BY n DESC, best_rank) AS seed_rank FROM (
            SELECT antecedent, count(*) AS n, min(rule_rank) AS best_rank FROM ranked GROUP BY antecedent)
          QUALIFY seed_rank <= 3)
SELECT row_number() OVER (ORDER BY seed_rank, rule_rank) AS rank, r.antecedent, consequent, confidence, lift
FROM ranked r JOIN seeds s ON s.antecedent = r.antecedent WHERE rule_rank <= 20
ORDER BY rank LIMIT 6
"""

# Holdout by brute force: every (test basket, catalog name) pair is scored.
RECOMMENDATION_HOLDOUT_SQL = """
WITH lines AS (SELECT f.customer_id, f.time_id, p.name AS item FROM fact_transactions f
               JOIN products p ON f.product_id = p.product_id WHERE f.customer_id IS NOT NULL),
train AS (SELECT * FROM lines WHERE time_id < 20240701),
sets AS (SELECT DISTINCT customer_id, time_id, item FROM train),
n AS (SELECT count(*)::DOUBLE AS n FROM (SELECT DISTINCT customer_id, time_id FROM sets)),
items AS (SELECT item, count(*) AS c FROM sets GROUP BY item),
freq AS (SELECT item, c FROM items, n WHERE c >= 0.01 * n.n),
fs AS (SELECT s.* FROM sets s JOIN freq USING (item)),
pairs AS (SELECT a.item AS antecedent, b.item AS consequent, count(*) AS pc FROM fs a JOIN fs b
          ON a.customer_id = b.customer_id AND a.time_id = b.time_id AND a.item <> b.item GROUP BY 1, 2),
rules AS (SELECT antecedent, consequent, pc::DOUBLE / fa.c AS confidence FROM pairs JOIN freq fa ON fa.item = antecedent
          WHERE pc::DOUBLE / fa.c >= 0.3),
test AS (SELECT customer_id, time_id, item FROM (SELECT DISTINCT customer_id, time_id, item FROM lines
         WHERE time_id >= 20240701)
         QUALIFY count(*) OVER (PARTITION BY customer_id, time_id) >= 2),
hidden AS (SELECT customer_id, time_id,
                  arg_min(item, md5(customer_id::VARCHAR || '|' || time_id::VARCHAR || '|' || item)) AS hidden
           FROM test GROUP BY ALL),
remaining AS (SELECT t.* FROM test t JOIN hidden h USING (customer_id, time_id) WHERE t.item <> h.hidden),
catalog AS (SELECT DISTINCT name AS cand FROM products),
pairs_all AS (SELECT h.customer_id, h.time_id, c.cand, c.cand = h.hidden AS pos FROM hidden h, catalog c
              WHERE NOT EXISTS (SELECT 1 FROM remaining r WHERE r.customer_id = h.customer_id
                                AND r.time_id = h.time_id AND r.item = c.cand)),
best AS (SELECT r.customer_id, r.time_id, ru.consequent AS cand, max(ru.confidence) AS c
         FROM remaining r JOIN rules ru ON ru.antecedent = r.item GROUP BY ALL),
scored AS (SELECT p.*, b.c FROM pairs_all p LEFT JOIN best b USING (customer_id, time_id, cand)),
th AS (SELECT i / 20 AS threshold FROM range(1, 20) r(i)),
cm AS (SELECT threshold, count(*) FILTER (WHERE pos AND c >= threshold) AS tp,
              count(*) FILTER (WHERE NOT pos AND c >= threshold) AS fp,
              count(*) FILTER (WHERE pos AND (c IS NULL OR c < threshold)) AS fn,
              count(*) FILTER (WHERE NOT pos AND (c IS NULL OR c < threshold)) AS tn
       FROM th, scored GROUP BY threshold)
SELECT threshold, tp, fp, fn, tn, tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / nullif(tp + fn, 0)::DOUBLE AS recall,
       fp / nullif(fp + tn, 0)::DOUBLE AS fpr
FROM cm
"""


def oracle(name: str) -> str:
    """The DuckDB oracle of one report job."""
    from cartwise.plans.mining import customer_rules_sql
    from cartwise.sources.feed import PURCHASES_SQL

    rules = customer_rules_sql()
    ranked = TOP_RULES_RANKED_SQL.format(rules=rules)
    sizes = CUSTOMER_BASKET_SIZES_SQL.format(purchases=PURCHASES_SQL)
    if name == "basket_size_histogram":
        values = f"SELECT 'size' AS series, x FROM ({sizes})"
        return BASKET_SIZE_HISTOGRAM_SQL.format(histogram=HISTOGRAM_SQL.format(values=values, bins=50))
    if name == "rule_histograms":
        return HISTOGRAM_SQL.format(values=RULE_HISTOGRAMS_SQL.format(ranked=ranked), bins=30)
    return {
        "dataset_summary": DATASET_SUMMARY_SQL.format(purchases=PURCHASES_SQL),
        "basket_size_density": BASKET_SIZE_DENSITY_SQL.format(sizes=sizes),
        "top_items": TOP_ITEMS_SQL.format(purchases=PURCHASES_SQL),
        "weekday_activity": WEEKDAY_ACTIVITY_SQL.format(purchases=PURCHASES_SQL),
        "monthly_trend": MONTHLY_TREND_SQL.format(purchases=PURCHASES_SQL),
        "monthly_cart_size": MONTHLY_CART_SIZE_SQL.format(purchases=PURCHASES_SQL),
        "rule_bands": RULE_BANDS_SQL.format(rules=rules),
        "rule_summary": RULE_SUMMARY_SQL.format(rules=rules),
        "rule_threshold_sweep": RULE_THRESHOLD_SWEEP_SQL.format(rules=rules),
        "item_importance": ITEM_IMPORTANCE_SQL.format(rules=rules),
        "rule_network": RULE_NETWORK_SQL.format(ranked=ranked),
        "recommendation_flow": RECOMMENDATION_FLOW_SQL.format(ranked=ranked),
        "recommendation_holdout": RECOMMENDATION_HOLDOUT_SQL,
    }[name]
