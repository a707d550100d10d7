"""The sales cube counts every customer once in each row, whatever the row sums up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

from cartwise import schemas
from cartwise.operators.olap import CUBE_DIMENSIONS, sales_cube


def made_up_tables(spark):
    """Facts with repeated lines and without customers, categories or prices; customers with several profiles or none."""
    rows = [(c, day, category, price) for c, day, category, price in [
        (1, 20240105, "dairy", 2), (1, 20240105, "dairy", 2), (1, 20240106, "bakery", 3), (1, 20240207, "dairy", 5),
        (2, 20240105, "dairy", 7), (2, 20240301, None, 1), (3, 20240105, "bakery", None), (4, 20240207, "dairy", -4),
        (None, 20240105, "dairy", 6), (None, 20240105, "dairy", 6), (None, 20240401, "snacks", None)]]
    facts = [{"transaction_id": i, "customer_id": c, "time_id": day, "category": category, "quantity": i % 3,
              "total_price": None if price is None else Decimal(price)} for i, (c, day, category, price) in enumerate(rows)]
    at = dt.datetime(2024, 1, 1)
    profiles = [(1, " PORTO ", "New", at), (1, "lisboa", "Premium", at + dt.timedelta(1)), (2, "Lisboa", "Regular", at),
                (3, None, "Premium", at), (3, None, "Premium", at), (None, "Faro", "New", at)]
    names = ("customer_id", "location", "customer_segment", "last_updated")
    return (facts, spark.createDataFrame([{f: r.get(f) for f in schemas.FACT_TRANSACTIONS.names} for r in facts], schemas.FACT_TRANSACTIONS),
            spark.createDataFrame([{f: dict(zip(names, p)).get(f) for f in schemas.CUSTOMER_PROFILES.names} for p in profiles],
                                  schemas.CUSTOMER_PROFILES))


def test_every_row_counts_its_own_customers(spark):
    lines, facts, profiles = made_up_tables(spark)
    known = {1: ("Lisboa", "Premium"), 2: ("Lisboa", "Regular"), 3: (None, "Premium")}
    want = {}
    for n in range(len(CUBE_DIMENSIONS) + 1):
        for grouped in combinations(CUBE_DIMENSIONS, n):
            for line in lines:
                day = str(line["time_id"])
                values = dict(zip(CUBE_DIMENSIONS, (f"{day[:4]}-{day[4:6]}", line["category"], *known.get(line["customer_id"], (None, None)))))
                key = (",".join(grouped), *[values[d] if d in grouped else None for d in CUBE_DIMENSIONS])
                want.setdefault(key, []).append(line)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in sales_cube(facts, profiles).collect()}
    assert got == {key: (
        sum(prices) if (prices := [x["total_price"] for x in of if x["total_price"] is not None]) else None,
        sum(x["quantity"] for x in of), len({x["customer_id"] for x in of} - {None})) for key, of in want.items()}


def test_groupings_do_not_multiply_the_lines_of_customers(spark):
    _, facts, profiles = made_up_tables(spark)
    plan = sales_cube(facts, profiles)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    expanded = [line for line in plan if "Expand" in line]
    assert len(expanded) == 1 and "customer_id" not in expanded[0]


def test_no_facts_give_no_rows(spark):
    _, facts, profiles = made_up_tables(spark)
    assert sales_cube(facts.limit(0), profiles).count() == 0
