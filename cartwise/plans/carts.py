"""Cart jobs: recommendations for tables of carts, trees and graphs, and cart scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import carts as cart_ops
from cartwise.operators import recommend as rec
from cartwise.operators.catalog import resolve_cart_items
from cartwise.plans.common import resolved_cart_items, served_rules, visit_rules
from cartwise.session import run_dir
from cartwise.sources.sinks import write_table
from cartwise.sources.tables import read_table


def recommend(spark: SparkSession, data_dir: str, top_n: int = 5, rules_path: str | None = None) -> DataFrame:
    """Per submitted cart, the top ``top_n`` rule recommendations.

    Here and below, ``rules_path`` names a rules table that the mining job wrote; without it rules are mined anew.
    """
    return rec.recommend(resolved_cart_items(spark, data_dir), served_rules(spark, data_dir, rules_path), top_n)


def enrich(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Add id, price, category and icon of the catalog row named by each recommended item."""
    cat = products.select(F.col("name").alias("item"), "product_id", "price", "category", "img")
    return recs.join(cat, "item", "left").select(
        "cart_id", "rank", "item", "reason_item", "confidence_pct", "support", "lift", "users_bought", "strength",
        "product_id", "price", "category", "img")


def cart_recommendation_batch(spark: SparkSession, data_dir: str, top_n: int = 8,
                              out_dir: str | None = None, rules_path: str | None = None) -> DataFrame:
    """Score every submitted cart against the mined rules and write its top enriched recommendations."""
    products = read_table(spark, data_dir, "products")
    recs = rec.recommend(resolved_cart_items(spark, data_dir), served_rules(spark, data_dir, rules_path), top_n)
    out = os.path.join(out_dir or run_dir(spark, "cart_recommendations"), "cart_recommendations")
    return write_table(enrich(recs, products), out)


def rule_release_run(spark: SparkSession, data_dir: str, release_date: str = "2024-07-01",
                     out_dir: str | None = None) -> DataFrame:
    """What new rules would change in every cart's recommendations, before they are released.

    The rules in use come from the facts loaded before ``release_date``, the new ones
    from all facts.  Both are written as tables, and the carts are served from these.
    """
    out = out_dir or run_dir(spark, "rule_release")
    served = []
    for version, before in (("stored", release_date), ("fresh", None)):
        path = os.path.join(out, f"{version}_rules")
        write_table(visit_rules(spark, data_dir, materialize=False, loaded_before=before), path)
        served.append(recommend(spark, data_dir, 8, path))
    return rec.compare_recommendations(*served)


def recommendation_tiers(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    """Each cart's top twenty recommendations split into confidence tiers with caps."""
    return rec.recommendation_tiers(recommend(spark, data_dir, 20, rules_path))


def recommendation_summary(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    """Per cart summary of its top twenty recommendations and the rules its items trigger."""
    items = resolved_cart_items(spark, data_dir)
    rules = served_rules(spark, data_dir, rules_path)
    return rec.recommendation_summary(items, rec.recommend(items, rules, 20), rules)


def recommendation_graph(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    """Two-level recommendation graph of every cart."""
    return rec.recommendation_graph(resolved_cart_items(spark, data_dir), served_rules(spark, data_dir, rules_path))


def association_tree(spark: SparkSession, data_dir: str, max_depth: int = 5, rules_path: str | None = None) -> DataFrame:
    """Depth-bounded association tree of every cart, as node rows."""
    return rec.association_tree(resolved_cart_items(spark, data_dir), served_rules(spark, data_dir, rules_path), max_depth)


def cart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current quantity of every cart line from the add/remove event log."""
    return cart_ops.cart_state(read_table(spark, data_dir, "cart_events"))


def cart_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitted cart: distinct products, lines, total and mean prices."""
    return cart_ops.cart_metrics(read_table(spark, data_dir, "cart_lines"))


def cart_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic spend segment of every submitted cart."""
    return cart_ops.cart_segment(cart_ops.cart_metrics(read_table(spark, data_dir, "cart_lines")))


def _cart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_cart_items(read_table(spark, data_dir, "cart_lines"), read_table(spark, data_dir, "products"))


def cart_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely shopper age group of every submitted cart."""
    lines = read_table(spark, data_dir, "cart_lines")
    return cart_ops.cart_age_group(lines, _cart_products(spark, data_dir), read_table(spark, data_dir, "age_weights"))


def cart_age_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reason behind each cart's age guess: its number of products and their commonest categories."""
    lines = read_table(spark, data_dir, "cart_lines")
    return cart_ops.cart_age_reason(lines, _cart_products(spark, data_dir), read_table(spark, data_dir, "age_weights"))


def cart_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three meal intents of every submitted cart."""
    lines = read_table(spark, data_dir, "cart_lines")
    return cart_ops.cart_intent(lines, _cart_products(spark, data_dir), read_table(spark, data_dir, "intent_patterns"))


def score_carts(cart_lines: DataFrame, products: DataFrame, weights: DataFrame, patterns: DataFrame) -> DataFrame:
    """One row per cart with a positive line: spend segment, winning age group and top intent."""
    seg = cart_ops.cart_segment(cart_ops.cart_metrics(cart_lines))
    cart_products = resolve_cart_items(cart_lines, products)
    age = cart_ops.cart_age_group(cart_lines, cart_products, weights).filter("is_top").select(
        "cart_id", "age_group", F.col("percent").alias("age_pct"))
    intent = cart_ops.cart_intent(cart_lines, cart_products, patterns).filter(F.col("rank") == 1).select(
        "cart_id", "intent", "intent_pct")
    return seg.join(age, "cart_id", "left").join(intent, "cart_id", "left").select(
        "cart_id", "segment", F.col("score").alias("segment_score"), "confidence", "age_group", "age_pct",
        "intent", "intent_pct")


def cart_scoring_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every submitted cart at once and write one score row per cart."""
    scores = score_carts(read_table(spark, data_dir, "cart_lines"), read_table(spark, data_dir, "products"),
                         read_table(spark, data_dir, "age_weights"), read_table(spark, data_dir, "intent_patterns"))
    return write_table(scores, os.path.join(out_dir or run_dir(spark, "cart_scores"), "cart_scores"))


# DuckDB oracles of the jobs above, over the raw tables.  ``{rules}`` is the
# served-rules oracle; a recommendation set is a keyed list of item names.
CART_ITEMS_SQL = """
SELECT DISTINCT c.cart_id, p.name AS item FROM cart_lines c JOIN products p ON c.product_id = p.product_id
"""

RECOMMEND_SETS_SQL = """
SELECT {keys}, rank, consequent AS item, antecedent AS reason_item, confidence, support, lift, users_bought FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY confidence DESC, consequent) AS rank FROM (
    SELECT s.*, r.consequent, r.antecedent, r.confidence, r.support, r.lift, r.users_bought,
           row_number() OVER (PARTITION BY {s_keys}, r.consequent ORDER BY r.confidence DESC, r.antecedent) AS rn
    FROM ({sets}) s JOIN ({rules}) r ON r.antecedent = s.item
    WHERE NOT EXISTS (SELECT 1 FROM ({sets}) s2 WHERE {same_set} AND s2.item = r.consequent))
  WHERE rn = 1)
WHERE rank <= {top_n}
"""

RECOMMEND_SQL = """
SELECT cart_id, rank, item, reason_item, 100 * confidence AS confidence_pct, support, lift, users_bought,
       CASE WHEN lift > 1.5 THEN 'Strong' ELSE 'Moderate' END AS strength
FROM ({recs})
"""

CART_RECOMMENDATION_BATCH_SQL = """
SELECT r.*, p.product_id, p.price, p.category, p.img FROM ({recommend}) r LEFT JOIN products p ON p.name = r.item
"""

RECOMMENDATION_TIERS_SQL = """
WITH t AS (SELECT *, CASE WHEN confidence_pct >= 60 THEN 'high' WHEN confidence_pct >= 30 THEN 'medium'
                          ELSE 'low' END AS tier FROM ({recommend})),
r AS (SELECT *, row_number() OVER (PARTITION BY cart_id, tier ORDER BY rank) AS tier_rank FROM t),
k AS (SELECT * FROM r WHERE tier_rank <= CASE tier WHEN 'high' THEN 5 WHEN 'medium' THEN 4 ELSE 3 END)
SELECT cart_id, tier, tier_rank, item, reason_item, confidence_pct, lift,
       count(*) OVER (PARTITION BY cart_id, tier) AS tier_count
FROM k
"""

RECOMMENDATION_SUMMARY_SQL = """
WITH recs AS ({recommend}), cart AS ({cart_items}),
trig AS (SELECT c.cart_id, count(r.antecedent) AS rules_triggered
         FROM cart c LEFT JOIN ({rules}) r ON r.antecedent = c.item GROUP BY c.cart_id),
st AS (SELECT cart_id, count(*) AS n, avg(confidence_pct) AS ac, avg(lift) AS al,
              list(item ORDER BY rank) FILTER (WHERE rank <= 5) AS picks,
              sum(users_bought) FILTER (WHERE rank <= 5) AS tub
       FROM recs GROUP BY cart_id)
SELECT t.cart_id, coalesce(st.n, 0) AS n_recommendations, coalesce(st.ac, 0) AS avg_confidence_pct,
       coalesce(st.al, 0) AS avg_lift, coalesce(st.picks, []) AS top_picks, coalesce(st.tub, 0) AS top_users_bought,
       t.rules_triggered
FROM trig t LEFT JOIN st ON st.cart_id = t.cart_id
"""

RECOMMENDATION_GRAPH_SQL = """
WITH level1 AS ({level1}),
sets2 AS (SELECT l.cart_id, l.item AS parent, c.item FROM level1 l JOIN ({cart_items}) c ON c.cart_id = l.cart_id
          UNION SELECT cart_id, item, item FROM level1),
level2 AS ({level2})
SELECT cart_id, 1 AS level, NULL AS parent, rank, item, 100 * confidence AS confidence_pct, lift, users_bought
FROM level1
UNION ALL
SELECT cart_id, 2, parent, rank, item, 100 * confidence, lift, users_bought FROM level2
"""

CART_STATE_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM cart_events WHERE product_id IS NOT NULL ORDER BY event_id),
d AS (SELECT cart_id, product_id, ts, event_id,
             CASE lower(trim(action)) WHEN 'add' THEN 1 WHEN 'remove' THEN -1 END AS delta FROM ev),
r AS (SELECT *, sum(delta) OVER (PARTITION BY cart_id, product_id ORDER BY ts, event_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM d WHERE delta IS NOT NULL)
SELECT cart_id, product_id, (sum(delta) - least(0, min(run)))::BIGINT AS quantity FROM r
GROUP BY cart_id, product_id HAVING sum(delta) - least(0, min(run)) > 0
"""

CART_METRICS_SQL = """
SELECT cart_id, count(DISTINCT product_id) AS distinct_products, count(*) AS line_count,
       sum(price * quantity) AS total, sum(price * quantity)::DOUBLE / sum(quantity) AS avg_unit_price,
       avg(price::DOUBLE) AS avg_line_price
FROM cart_lines WHERE quantity > 0 GROUP BY cart_id
"""

CART_SEGMENT_SQL = """
WITH m AS ({metrics}),
b AS (SELECT cart_id, CASE WHEN total < 300 THEN 0 WHEN total < 800 THEN 1 ELSE 2 END AS base_id,
             CASE WHEN total < 300 THEN 85 WHEN total < 800 THEN 80 ELSE 90 END
             + CASE WHEN distinct_products > 8 THEN 5 WHEN distinct_products < 3 THEN -5 ELSE 0 END AS score,
             avg_unit_price AS u FROM m),
s AS (SELECT cart_id, CASE WHEN base_id = 0 AND u > 150 THEN 1 WHEN base_id = 2 AND u < 50 THEN 1 ELSE base_id END
             AS segment_id, score FROM b)
SELECT cart_id, segment_id, ['Budget', 'Regular', 'Premium'][segment_id + 1] AS segment, score,
       least(75 + score / 4.0, 99)::DOUBLE AS confidence,
       CASE segment_id WHEN 0 THEN 'Budget shopper: small baskets focused on essentials and value'
                       WHEN 1 THEN 'Regular shopper: balanced baskets with everyday spending'
                       ELSE 'Premium shopper: large, high-value baskets' END AS description
FROM s
"""

CART_AGE_GROUP_SQL = """
WITH cp AS (SELECT DISTINCT c.cart_id, p.product_id, p.category FROM cart_lines c
            JOIN products p ON c.product_id = p.product_id),
groups AS (SELECT unnest(['18-25', '25-35', '35-45', '45-60']) AS age_group),
carts AS (SELECT DISTINCT cart_id FROM cart_lines),
s AS (SELECT cp.cart_id, g.age_group, sum(coalesce(w.weight, 0.5)) AS s FROM cp CROSS JOIN groups g
      LEFT JOIN age_weights w ON w.age_group = g.age_group AND w.category = cp.category GROUP BY ALL),
grid AS (SELECT c.cart_id, g.age_group, s.s FROM carts c CROSS JOIN groups g
         LEFT JOIN s ON s.cart_id = c.cart_id AND s.age_group = g.age_group),
pct AS (SELECT cart_id, age_group,
               CASE WHEN sum(s) OVER (PARTITION BY cart_id) IS NULL THEN 25.0
                    ELSE round((s * 100 / sum(s) OVER (PARTITION BY cart_id))::DECIMAL(18, 6), 1) END::DOUBLE
               AS percent FROM grid)
SELECT cart_id, age_group, percent,
       row_number() OVER (PARTITION BY cart_id ORDER BY percent DESC, age_group) = 1 AS is_top
FROM pct
"""

CART_AGE_REASON_SQL = """
WITH cp AS (SELECT DISTINCT c.cart_id, p.product_id, p.category FROM cart_lines c
            JOIN products p ON c.product_id = p.product_id),
n AS (SELECT cart_id, count(*) AS n FROM cp GROUP BY cart_id),
cat AS (SELECT cart_id, category, row_number() OVER (PARTITION BY cart_id ORDER BY count(*) DESC, min(product_id)) AS r
        FROM cp WHERE category IS NOT NULL GROUP BY cart_id, category),
main AS (SELECT cart_id, list(category ORDER BY r) AS categories FROM cat WHERE r <= 2 GROUP BY cart_id)
SELECT a.cart_id, a.age_group, a.percent, coalesce(n.n, 0), coalesce(main.categories, [])
FROM ({age}) a LEFT JOIN n USING (cart_id) LEFT JOIN main USING (cart_id) WHERE a.is_top
"""

RULE_RELEASE_SQL = """
SELECT cart_id, item, o.rank AS old_rank, n.rank AS new_rank, o.confidence_pct, n.confidence_pct,
       CASE WHEN o.rank IS NULL THEN 'entered' WHEN n.rank IS NULL THEN 'left' WHEN o.rank <> n.rank THEN 'moved'
            ELSE 'same' END AS change
FROM ({old}) o FULL JOIN ({new}) n USING (cart_id, item)
"""

CART_INTENT_SQL = """
WITH names AS (SELECT DISTINCT c.cart_id, lower(p.name) AS name FROM cart_lines c
               JOIN products p ON c.product_id = p.product_id),
kw AS (SELECT priority, intent, unnest(list_distinct(keywords)) AS keyword FROM intent_patterns),
sizes AS (SELECT priority, intent, count(*) AS n FROM kw GROUP BY ALL),
hits AS (SELECT DISTINCT n.cart_id, k.priority, k.intent, k.keyword FROM names n
         JOIN kw k ON contains(n.name, k.keyword)),
sc AS (SELECT h.cart_id, h.priority, h.intent, count(*)::DOUBLE * 100.0 / any_value(s.n) AS pct
       FROM hits h JOIN sizes s ON s.priority = h.priority GROUP BY h.cart_id, h.priority, h.intent),
top AS (SELECT cart_id, row_number() OVER (PARTITION BY cart_id ORDER BY pct DESC, priority) AS rank, intent,
               floor(pct + 0.5)::INTEGER AS intent_pct FROM sc QUALIFY rank <= 3)
SELECT * FROM top
UNION ALL
SELECT cart_id, 1, 'Mixed Shopping', 100 FROM (SELECT DISTINCT cart_id FROM cart_lines)
WHERE cart_id NOT IN (SELECT cart_id FROM top)
"""

CART_SCORING_RUN_SQL = """
SELECT s.cart_id, s.segment, s.score AS segment_score, s.confidence, a.age_group, a.percent AS age_pct,
       i.intent, i.intent_pct
FROM ({segment}) s
LEFT JOIN ({age}) a ON a.cart_id = s.cart_id AND a.is_top
LEFT JOIN ({intent}) i ON i.cart_id = s.cart_id AND i.rank = 1
"""


def recommend_sets_sql(sets: str, keys: list[str], top_n: int, rules: str) -> str:
    """The set-recommendation oracle for key columns ``keys``."""
    return RECOMMEND_SETS_SQL.format(
        keys=", ".join(keys), s_keys=", ".join(f"s.{k}" for k in keys), sets=sets, rules=rules, top_n=top_n,
        same_set=" AND ".join(f"s2.{k} = s.{k}" for k in keys))


def oracle(name: str) -> str:
    """The DuckDB oracle of one cart job."""
    from cartwise.plans.mining import rules_sql

    rules = rules_sql()

    def recommend_sql(top_n: int, rules: str = rules) -> str:
        return RECOMMEND_SQL.format(recs=recommend_sets_sql(CART_ITEMS_SQL, ["cart_id"], top_n, rules))

    metrics = CART_METRICS_SQL
    segment = CART_SEGMENT_SQL.format(metrics=metrics)
    if name == "recommend":
        return recommend_sql(5)
    if name == "cart_recommendation_batch":
        return CART_RECOMMENDATION_BATCH_SQL.format(recommend=recommend_sql(8))
    if name == "rule_release_run":
        return RULE_RELEASE_SQL.format(old=recommend_sql(8, rules_sql(facts="f.load_date < '2024-07-01'")),
                                       new=recommend_sql(8))
    if name == "recommendation_tiers":
        return RECOMMENDATION_TIERS_SQL.format(recommend=recommend_sql(20))
    if name == "recommendation_summary":
        return RECOMMENDATION_SUMMARY_SQL.format(recommend=recommend_sql(20), cart_items=CART_ITEMS_SQL, rules=rules)
    if name == "recommendation_graph":
        level1 = recommend_sets_sql(CART_ITEMS_SQL, ["cart_id"], 5, rules)
        level2 = recommend_sets_sql("SELECT * FROM sets2", ["cart_id", "parent"], 3, rules)
        return RECOMMENDATION_GRAPH_SQL.format(level1=level1, level2=level2, cart_items=CART_ITEMS_SQL)
    if name == "cart_scoring_run":
        return CART_SCORING_RUN_SQL.format(segment=segment, age=CART_AGE_GROUP_SQL, intent=CART_INTENT_SQL)
    return {
        "cart_state": CART_STATE_SQL, "cart_metrics": metrics, "cart_segment": segment,
        "cart_age_group": CART_AGE_GROUP_SQL, "cart_age_reason": CART_AGE_REASON_SQL.format(age=CART_AGE_GROUP_SQL),
        "cart_intent": CART_INTENT_SQL,
    }[name]
