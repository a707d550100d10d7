"""Small hand-worked cases: rules, recommendations, trees, quality checks and cart heuristics."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from cartwise.operators import carts, mining, quality
from cartwise.operators import recommend as rec
from cartwise.operators.catalog import categorize
from cartwise.operators.segments import rfm_segments
from cartwise.sources.tables import read_table

# Five visits of three members, one CSV line per item (invented for the test).
VISITS = [
    (1, 20240101, ["milk", "bread", "butter"]),
    (1, 20240106, ["milk", "bread", "milk"]),
    (2, 20240101, ["milk", "soda"]),
    (2, 20240213, ["bread", "butter"]),
    (3, 20240205, ["milk", "bread", "butter", "soda"]),
]

EXPECTED_RULES = {
    ("butter", "bread"): (3, 0.6, 1.0, 1.25),
    ("soda", "milk"): (2, 0.4, 1.0, 1.25),
    ("bread", "butter"): (3, 0.6, 0.75, 1.25),
    ("bread", "milk"): (3, 0.6, 0.75, 0.9375),
    ("milk", "bread"): (3, 0.6, 0.75, 0.9375),
    ("butter", "milk"): (2, 0.4, 2 / 3, 0.8333333333),
    ("milk", "butter"): (2, 0.4, 0.5, 0.8333333333),
    ("milk", "soda"): (2, 0.4, 0.5, 1.25),
    ("soda", "bread"): (1, 0.2, 0.5, 0.625),
    ("soda", "butter"): (1, 0.2, 0.5, 0.8333333333),
    ("butter", "soda"): (1, 0.2, 1 / 3, 0.8333333333),
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(c, t, item) for c, t, items in VISITS for item in items]
    return spark.createDataFrame(rows, "customer_id long, time_id int, item string")


@pytest.fixture(scope="module")
def rules(lines):
    return mining.mine_rules(lines, ["customer_id", "time_id"]).cache()


def test_rules_match_hand_worked_table(rules):
    got = {(r.antecedent, r.consequent): (r.users_bought, r.support, r.confidence, r.lift) for r in rules.collect()}
    assert set(got) == set(EXPECTED_RULES)
    for key, (n, s, c, lift) in EXPECTED_RULES.items():
        assert got[key][0] == n
        assert got[key][1:] == pytest.approx((s, c, lift), rel=1e-9)


def test_support_threshold_applies_to_items_only(lines):
    assert mining.mine_rules(lines, ["customer_id", "time_id"], min_support=0.3).count() == 11


def test_recommend_best_rule_per_item(spark, rules):
    cart = spark.createDataFrame([(7, "milk"), (7, "butter")], "cart_id long, item string")
    got = [(r.item, r.reason_item, r.confidence_pct) for r in rec.recommend(cart, rules, 5).orderBy("rank").collect()]
    assert got == [("bread", "butter", 100.0), ("soda", "milk", 50.0)]


def test_recommendation_graph_two_levels(spark, rules):
    cart = spark.createDataFrame([(1, "bread")], "cart_id long, item string")
    rows = rec.recommendation_graph(cart, rules).collect()
    level2 = {(r.parent, r.item): round(r.confidence_pct, 1) for r in rows if r.level == 2}
    assert level2 == {("butter", "milk"): 75.0, ("butter", "soda"): 33.3, ("milk", "butter"): 75.0, ("milk", "soda"): 50.0}
    assert sorted(r.item for r in rows if r.level == 1) == ["butter", "milk"]


def test_association_tree_children_expand_own_item(spark, rules):
    cart = spark.createDataFrame([(1, "bread")], "cart_id long, item string")
    rows = rec.association_tree(cart, rules, max_depth=2).collect()
    depth2 = {(r.parent, r.item): r.confidence_pct for r in rows if r.depth == 2}
    assert depth2 == {("butter", "milk"): 66.7, ("butter", "soda"): 33.3, ("milk", "butter"): 50.0, ("milk", "soda"): 50.0}
    for r in rows:
        assert len(set(r.path)) == len(r.path) and "bread" not in r.path


def test_quality_checks_on_dirty_facts(spark):
    facts = spark.createDataFrame(
        [(1, 1, 1, 20240101, Decimal("10")), (2, 1, 1, 20240101, Decimal("10")), (3, 1, 1, 20240101, Decimal("0")),
         (4, None, 2, 20240101, Decimal("-5")), (5, None, 2, 20240101, None), (6, 2, 99, 20240102, Decimal("10")),
         (7, 2, None, 20240102, Decimal("10"))],
        "transaction_id long, customer_id long, product_id long, time_id int, total_price decimal(18,2)")
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    report = {r.rule_name: (r.records_affected, r.severity) for r in quality.quality_report(facts, products).collect()}
    assert report == {"negative_prices": (1, "ERROR"), "null_customers": (2, "WARNING"),
                      "duplicates": (2, "WARNING"), "orphans": (2, "ERROR")}


def test_keyword_priority(spark, small_dir):
    names = spark.createDataFrame([(1, "Ice Cream"), (2, "canned beer"), (3, "candles"), (4, None)],
                                  "product_id long, name string")
    got = {r.product_id: r.category for r in categorize(names, read_table(spark, small_dir, "category_keywords")).collect()}
    assert got == {1: "dairy", 2: "beverages", 3: "other", 4: "other"}


def test_monetary_quintiles(spark):
    metrics = spark.createDataFrame([(i, 10, i, Decimal(10 * i)) for i in range(1, 8)],
                                    "customer_id long, recency_days int, frequency long, monetary decimal(28,2)")
    got = [r.m_score for r in rfm_segments(metrics).orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_floor_at_zero_cart_state(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    ev = spark.createDataFrame(
        [(1, t0, 9, 5, "remove"), (2, t0 + dt.timedelta(minutes=1), 9, 5, "add"),
         (3, t0 + dt.timedelta(minutes=2), 9, 5, " ADD "), (4, t0 + dt.timedelta(hours=3), 9, 5, "remove"),
         (4, t0 + dt.timedelta(hours=3), 9, 5, "remove")],
        "event_id long, ts timestamp_ntz, cart_id long, product_id long, action string")
    assert [(r.cart_id, r.product_id, r.quantity) for r in carts.cart_state(ev).collect()] == [(9, 5, 1)]


@pytest.mark.parametrize("price, qty, segment, score, confidence", [
    (Decimal("200"), 1, "Regular", 80, 95.0),
    (Decimal("40"), 20, "Regular", 85, 96.25),
    (Decimal("100"), 2, "Budget", 80, 95.0),
])
def test_cart_segment_cases(spark, price, qty, segment, score, confidence):
    lines = spark.createDataFrame([(1, 1, "x", price, qty)],
                                  "cart_id long, product_id long, item string, price decimal(18,2), quantity long")
    r = carts.cart_segment(carts.cart_metrics(lines)).first()
    assert (r.segment, r.score, r.confidence) == (segment, score, confidence)


def test_cart_segment_total_thresholds(spark):
    # Three products, four units each, so the total is 12 x price and the unit price stays in 50..150 or below.
    totals = [Decimal("299.04"), Decimal("300"), Decimal("798.96"), Decimal("800.04")]
    lines = spark.createDataFrame(
        [(i, p, "x", t / 12, 4) for i, t in enumerate(totals) for p in range(1, 4)],
        "cart_id long, product_id long, item string, price decimal(18,2), quantity long")
    got = {r.cart_id: r.segment for r in carts.cart_segment(carts.cart_metrics(lines)).collect()}
    assert [got[i] for i in range(4)] == ["Budget", "Regular", "Regular", "Premium"]


@pytest.mark.parametrize("categories, expected", [
    (["snacks", "beverages"], [("18-25", 47.8)]),
    (["vegetables", "fruit"], [("45-60", 40.0), ("35-45", 36.7)]),
    (["dairy", "bakery"], [("25-35", 33.3)]),
])
def test_age_group_cases(spark, small_dir, categories, expected):
    products = spark.createDataFrame([(1, i, c) for i, c in enumerate(categories)],
                                     "cart_id long, product_id long, category string")
    got = carts.cart_age_group(products.select("cart_id"), products, read_table(spark, small_dir, "age_weights"))
    ranked = [(r.age_group, r.percent) for r in got.orderBy("percent", ascending=False).collect()]
    assert ranked[: len(expected)] == expected
    assert got.filter("is_top").first().age_group == expected[0][0]


def test_age_group_without_products(spark, small_dir):
    carts_df = spark.createDataFrame([(5,)], "cart_id long")
    none = spark.createDataFrame([], "cart_id long, product_id long, category string")
    got = carts.cart_age_group(carts_df, none, read_table(spark, small_dir, "age_weights")).collect()
    assert sorted((r.age_group, r.percent, r.is_top) for r in got) == [
        ("18-25", 25.0, True), ("25-35", 25.0, False), ("35-45", 25.0, False), ("45-60", 25.0, False)]


@pytest.mark.parametrize("names, expected", [
    (["bread", "butter", "cheese"], [("Sandwich Time", 43), ("Breakfast Feast", 29), ("Pasta Party", 17)]),
    (["eggs", "bacon", "bread"], [("Breakfast Feast", 43), ("Baking Session", 17), ("Sandwich Time", 14)]),
    (["pasta", "tomatoes", "cheese"], [("Pasta Party", 50), ("Pizza Night", 33), ("Sandwich Time", 29)]),
    (["candles"], [("Mixed Shopping", 100)]),
    (["shampoo"], [("Sandwich Time", 14)]),
])
def test_intent_cases(spark, small_dir, names, expected):
    cart_names = spark.createDataFrame([(1, n) for n in names], "cart_id long, name string")
    got = carts.cart_intent(cart_names.select("cart_id"), cart_names, read_table(spark, small_dir, "intent_patterns"))
    assert [(r.intent, r.intent_pct) for r in got.orderBy("rank").collect()] == expected


def test_incremental_load_batches(spark, tmp_path):
    from cartwise import schemas
    from cartwise.plans import warehouse

    data = str(tmp_path / "tables")
    # Five feed lines: two known items, a null, an unknown name and a third known item.
    feed = [(1, 1, "01-01-2024", "milk"), (2, 1, "01-01-2024", None), (3, 2, "01-01-2024", "unobtainium"),
            (4, 2, "01-01-2024", "bread"), (5, 3, "02-01-2024", "soda")]
    spark.createDataFrame([(*r, "f.csv", dt.datetime(2024, 1, 2)) for r in feed], schemas.PURCHASE_LINES).write.parquet(
        os.path.join(data, "purchase_lines.parquet"))
    spark.createDataFrame([(i, n, "x", Decimal("1"), "i", 0, n) for i, n in enumerate(["milk", "bread", "soda"], 1)],
                          schemas.PRODUCTS).write.parquet(os.path.join(data, "products.parquet"))
    spark.createDataFrame([], schemas.LOAD_AUDIT).write.parquet(os.path.join(data, "load_audit.parquet"))
    state = str(tmp_path / "state")
    runs = [tuple(warehouse.incremental_load(spark, data, batch_size=4, state_dir=state).first())[:3]
            for _ in range(3)]
    assert runs == [(4, 2, 2), (1, 1, 0), (0, 0, 0)]
    facts = spark.read.parquet(os.path.join(state, "fact_transactions"))
    assert sorted(r.transaction_id for r in facts.collect()) == [1, 4, 5]


def test_failed_incremental_load_is_logged_and_retried(spark, tmp_path):
    from cartwise import schemas
    from cartwise.plans import warehouse

    data = str(tmp_path / "tables")
    feed = [(1, 1, "01-01-2024", "milk"), (2, 1, "01-01-2024", "bread")]
    spark.createDataFrame([(*r, "f.csv", dt.datetime(2024, 1, 2)) for r in feed], schemas.PURCHASE_LINES).write.parquet(
        os.path.join(data, "purchase_lines.parquet"))
    spark.createDataFrame([], schemas.LOAD_AUDIT).write.parquet(os.path.join(data, "load_audit.parquet"))
    state = str(tmp_path / "state")
    # No products table yet: the run fails, logs FAILED, and records no offset.
    with pytest.raises(Exception):
        warehouse.incremental_load(spark, data, batch_size=10, state_dir=state)
    spark.createDataFrame([(1, "milk", "x", Decimal("1"), "i", 0, "milk")], schemas.PRODUCTS).write.parquet(
        os.path.join(data, "products.parquet"))
    assert tuple(warehouse.incremental_load(spark, data, batch_size=10, state_dir=state).first()) == (2, 1, 1, 2)
    log = {r.status for r in spark.read.parquet(os.path.join(state, "load_audit")).collect()}
    assert log == {"FAILED", "SUCCESS"}


def test_olap_rejects_unknown_columns(spark, small_dir):
    from cartwise.operators import olap

    facts = read_table(spark, small_dir, "fact_transactions")
    profiles = read_table(spark, small_dir, "customer_profiles")
    with pytest.raises(ValueError):
        olap.rollup(facts, "price; drop table")
    with pytest.raises(ValueError):
        olap.slice_dice(facts, profiles, "category", {"no_such_column": [1]})
    with pytest.raises(ValueError):
        olap.slice_dice(facts, profiles, "no_such_column", {})
    assert olap.rollup(facts, "time_id").count() > 0
