"""Properties and brute-force checks: ranks, cart replay, trees, rules, silhouettes, K-Means and plans."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from cartwise import schemas
from cartwise.functions.ranking import global_rank
from cartwise.operators import carts, segments
from cartwise.operators import recommend as rec
from cartwise.plans import carts as cart_jobs
from cartwise.plans import common, customers, mining
from cartwise.sources.tables import read_table


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", "c", None, "é", "Z"]), rng.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, s string, v int").repartition(7)
    from pyspark.sql import functions as F

    ranked = global_rank(df, [F.col("v").desc(), F.col("s").asc_nulls_first(), F.col("id")], "r", partitions=5)
    got = {r.id: r.r for r in ranked.collect()}

    def key(t):
        return (-t[2], t[1] is not None, (t[1] or "").encode(), t[0])

    want = {t[0]: i + 1 for i, t in enumerate(sorted(rows, key=key))}
    assert got == want


def _replay(events: pd.DataFrame) -> dict:
    ev = events[events["product_id"].notna()].drop_duplicates("event_id")
    ev = ev.assign(a=ev["action"].str.strip().str.lower()).sort_values(["ts", "event_id"])
    out = {}
    for (cart, product), grp in ev.groupby(["cart_id", "product_id"]):
        q = 0
        for a in grp["a"]:
            if a == "add":
                q += 1
            elif a == "remove":
                q = max(0, q - 1)
        if q > 0:
            out[(int(cart), int(product))] = q
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cart_state_equals_event_replay(spark, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    events = read_table(spark, d, "cart_events")
    got = {(r.cart_id, r.product_id): r.quantity for r in carts.cart_state(events).collect()}
    assert got == _replay(events.toPandas())


def _tree_brute_force(cart: set, rules: pd.DataFrame, max_depth: int) -> dict:
    by_ante = {a: g.sort_values(["confidence", "consequent"], ascending=[False, True])
               for a, g in rules.groupby("antecedent")}

    def candidates(items: set) -> list:
        rows = rules[rules["antecedent"].isin(items) & ~rules["consequent"].isin(items)]
        best = rows.sort_values(["confidence", "antecedent"], ascending=[False, True]).drop_duplicates("consequent")
        return list(best.sort_values(["confidence", "consequent"], ascending=[False, True]).itertuples())

    nodes = {}

    def expand(items: set, path: list, depth: int):
        if depth > max_depth:
            return
        cands = candidates(items) if depth == 1 else list(by_ante.get(path[-1], pd.DataFrame()).itertuples())
        kept = [c for c in cands[:10] if c.consequent not in cart and c.consequent not in path][:3]
        for c in kept:
            p = path + [c.consequent]
            nodes[tuple(p)] = (round(math.floor(c.confidence * 1000 + 0.5) / 10, 1), c.users_bought)
            expand({c.consequent}, p, depth + 1)

    expand(cart, [], 1)
    return nodes


def test_association_tree_equals_brute_force(spark, small_dir):
    rules = common.visit_rules(spark, small_dir, min_confidence=0.05)
    items = common.resolved_cart_items(spark, small_dir)
    tree = rec.association_tree(items, rules, max_depth=4).collect()
    rules_pd = rules.toPandas()
    carts_pd = items.toPandas().groupby("cart_id")["item"].apply(set)
    got: dict = {}
    for r in tree:
        got.setdefault(r.cart_id, {})[tuple(r.path)] = (r.confidence_pct, r.users_bought)
    checked = 0
    for cart_id, cart in carts_pd.items():
        want = _tree_brute_force(cart, rules_pd, 4)
        assert got.get(cart_id, {}) == want, cart_id
        checked += 1
    assert checked > 0


def test_rule_symmetry_and_ranges(spark, mid_dir):
    rules = {(r.antecedent, r.consequent): r for r in
             common.visit_rules(spark, mid_dir, min_confidence=0.0).collect()}
    assert rules
    for (a, b), r in rules.items():
        back = rules[(b, a)]
        assert r.support == pytest.approx(back.support, rel=1e-12)
        assert r.lift == pytest.approx(back.lift, rel=1e-9)
        assert 0 < r.confidence <= 1


def test_recommendations_never_in_cart(spark, mid_dir):
    recs = cart_jobs.recommend(spark, mid_dir, 20)
    items = common.resolved_cart_items(spark, mid_dir)
    clash = recs.join(items, ["cart_id", "item"])
    assert clash.count() == 0
    assert recs.filter("rank > 20").count() == 0


def test_rules_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in mining.association_rules_by_customer(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in mining.association_rules_by_customer(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.fixture(scope="module")
def planted_shop(spark, tmp_path_factory):
    """Made-up purchases of three kinds of customers: few cheap items, many cheap ones, many dear ones."""
    folder = str(tmp_path_factory.mktemp("planted"))
    rng, lines = np.random.default_rng(2), []
    for customer in range(90):
        count, price = [(4, 2), (40, 2), (40, 90)][customer % 3]
        lines += [(customer, int(i), price + rng.integers(0, 2)) for i in rng.permutation(50)[:count + rng.integers(0, 3)]]
    for name, rows in {"products": [{"product_id": i, "name": f"item {i}"} for i in range(50)],
                       "fact_transactions": [{"transaction_id": n, "customer_id": c, "product_id": p, "time_id": 20240105, "total_price": Decimal(int(x))}
                                             for n, (c, p, x) in enumerate(lines)]}.items():
        schema = schemas.TABLES[name]
        spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_segmentation_jobs_find_planted_kinds(spark, planted_shop):
    sweep = {r.k: r for r in customers.kmeans_elbow(spark, planted_shop, n_init=2).collect()}
    assert sorted(sweep) == list(range(2, 9)) and sweep[3].elbow_k == sweep[3].best_silhouette_k == 3
    assert sweep[3].silhouette > 0.8
    profiles = customers.cluster_profiles(spark, planted_shop, n_init=2).orderBy("avg_spent").collect()
    assert [(r.segment, r["size"]) for r in profiles] == [("Budget", 30), ("Regular", 30), ("Premium", 30)]
    kinds = {(r.customer_id % 3, r.segment) for r in customers.customer_segmentation_run(spark, planted_shop, n_init=2).collect()}
    assert kinds == {(0, "Budget"), (1, "Regular"), (2, "Premium")}


def test_rfm_scores_match_pandas_qcut(spark):
    rng = np.random.default_rng(5)
    n = 57
    frame = pd.DataFrame({"customer_id": np.arange(n), "recency_days": rng.permutation(n) * 3 + 1,
                          "frequency": rng.integers(1, 6, size=n), "monetary": rng.permutation(n) * 7.5 + 10})
    df = spark.createDataFrame(frame).selectExpr(
        "cast(customer_id as long) customer_id", "cast(recency_days as int) recency_days",
        "cast(frequency as long) frequency", "cast(monetary as decimal(28,2)) monetary")
    got = segments.rfm_segments(df).toPandas().sort_values("customer_id").reset_index(drop=True)
    r = 6 - (pd.qcut(frame["recency_days"], 5, labels=False) + 1)
    m = pd.qcut(frame["monetary"], 5, labels=False) + 1
    f = pd.qcut(frame.sort_values(["frequency", "customer_id"]).assign(rk=np.arange(1, n + 1))
                .sort_values("customer_id")["rk"], 5, labels=False) + 1
    assert got["r_score"].tolist() == r.tolist()
    assert got["m_score"].tolist() == m.tolist()
    assert got["f_score"].tolist() == f.tolist()


def test_batch_plans_use_no_python_udfs(spark, small_dir):
    from cartwise.plans import reports, storefront

    jobs = [mining.association_rules_by_customer, cart_jobs.recommend, cart_jobs.cart_state,
            cart_jobs.cart_age_group, cart_jobs.cart_intent, storefront.quality_check_run,
            reports.recommendation_holdout, customers.rfm_segments]
    import contextlib
    import io

    for job in jobs:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            job(spark, small_dir).explain("formatted")
        plan = buf.getvalue()
        assert "Scan" in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_recommend_plan_keeps_cart_partitioning(spark, small_dir):
    plan = _plan(cart_jobs.recommend(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # Cart lines are shuffled once, by cart; the aggregate and the ranking reuse that partitioning.
    assert plan.count("hashpartitioning(cart_id") == 1


def test_incremental_batch_pushes_seq_range_to_scan(spark, small_dir):
    from cartwise.operators import etl

    batch = etl.next_batch(read_table(spark, small_dir, "purchase_lines"), 0, 50)
    plan = _plan(batch)
    assert "PushedFilters" in plan and "GreaterThan(seq" in plan and "LessThanOrEqual(seq" in plan


def test_exact_quantiles_match_numpy_with_hot_value(spark):
    from cartwise.functions.ranking import exact_quantiles

    rng = np.random.default_rng(9)
    # A third of the values are one hot value; the rest spread out.
    vals = np.concatenate([np.full(300, 7.0), rng.normal(size=600) * 10])
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(vals)), "v": vals})).repartition(6)
    got = exact_quantiles(df, "v", [0.2, 0.4, 0.6, 0.8], ["id"]).first().edges
    assert got == pytest.approx(np.quantile(vals, [0.2, 0.4, 0.6, 0.8]).tolist(), abs=1e-12)


def test_feed_copies_collapse_without_sorting(spark, small_dir):
    from cartwise.plans.common import purchases

    plan = _plan(purchases(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_quality_run_scans_facts_once(spark, small_dir):
    from cartwise.operators import quality

    report = quality.quality_report(read_table(spark, small_dir, "fact_transactions"),
                                    read_table(spark, small_dir, "products"))
    plan = _plan(report)
    assert plan.count("fact_transactions.parquet") == 1
