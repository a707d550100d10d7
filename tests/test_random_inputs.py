"""Randomized inputs against plain-Python definitions: pair rules and cart replay."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwise.operators import carts, mining

ITEMS = ["milk", "bread", "butter", "soda", "eggs", "jam"]

baskets = st.lists(st.tuples(st.integers(1, 6), st.lists(st.sampled_from(ITEMS), min_size=1, max_size=6)),
                   min_size=1, max_size=25)


def _python_rules(rows, min_support, min_confidence):
    sets = {}
    for key, items in rows:
        sets.setdefault(key, set()).update(items)
    n = len(sets)
    count = Counter(i for s in sets.values() for i in s)
    frequent = {i for i, c in count.items() if c >= min_support * n}
    pairs = Counter(p for s in sets.values() for p in itertools.permutations(sorted(s & frequent), 2))
    out = {}
    for (a, b), c in pairs.items():
        conf = c / count[a]
        if conf >= min_confidence:
            out[(a, b)] = (c, c / n, conf, conf / (count[b] / n))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=baskets, min_support=st.sampled_from([0.01, 0.2, 0.5]), min_confidence=st.sampled_from([0.0, 0.3, 0.7]))
def test_rules_equal_python_definition(spark, rows, min_support, min_confidence):
    lines = spark.createDataFrame([(k, i) for k, items in rows for i in items], "member_id long, item string")
    got = {(r.antecedent, r.consequent): (r.users_bought, r.support, r.confidence, r.lift)
           for r in mining.mine_rules(lines, ["member_id"], min_support, min_confidence).collect()}
    want = _python_rules(rows, min_support, min_confidence)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == v[0]
        assert all(abs(x - y) <= 1e-12 * max(1.0, abs(y)) for x, y in zip(got[k][1:], v[1:]))


events = st.lists(st.tuples(st.integers(0, 40), st.integers(1, 3), st.integers(1, 3),
                            st.sampled_from(["add", "remove", "ADD", " remove", "noop"])),
                  min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=events, copies=st.integers(0, 3))
def test_cart_state_equals_replay(spark, evs, copies):
    t0 = dt.datetime(2024, 3, 1, 8, 0)
    # Event ids are arrival order; times jump around hours so events land in several chunks.
    rows = [(i, t0 + dt.timedelta(minutes=37 * m), c, p, a) for i, (m, c, p, a) in enumerate(evs)]
    rows += rows[:copies]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, cart_id long, product_id long, action string")
    got = {(r.cart_id, r.product_id): r.quantity for r in carts.cart_state(df).collect()}
    want = {}
    for _, ts, c, p, a in sorted(set(rows), key=lambda r: (r[1], r[0])):
        q = want.get((c, p), 0)
        act = a.strip().lower()
        q = q + 1 if act == "add" else max(0, q - 1) if act == "remove" else q
        want[(c, p)] = q
    assert got == {k: v for k, v in want.items() if v > 0}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-3, 3), min_size=0, max_size=60), parts=st.integers(1, 9))
def test_global_rank_equals_sorted_position(spark, values, parts):
    from pyspark.sql import functions as F

    from cartwise.functions.ranking import global_rank

    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "id long, v int").repartition(3)
    got = {r.id: r.r for r in global_rank(df, [F.col("v"), F.col("id")], "r", partitions=parts).collect()}
    want = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert got == want
