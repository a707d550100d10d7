"""CSV deliveries with awkward items, and the review of items that no load can place (all rows are made up)."""

from __future__ import annotations

import csv
import datetime
import random
from decimal import Decimal

from cartwise import schemas
from cartwise.operators.etl import fact_rows, names_within, new_catalog_rows, purchase_day, unknown_items, validate_batch
from cartwise.plans.warehouse import csv_feed_load

HEADER = ["seq", "member_number", "purchase_date", "item_description", "source_file", "received_at"]


def products_of(spark, names):
    return spark.createDataFrame([(i, n, "dairy", Decimal("2.50"), "i", 0, n) for i, n in enumerate(names, 1)],
                                 schemas.PRODUCTS)


def test_items_with_quotes_commas_and_line_breaks_stay_whole(spark, tmp_path):
    names = ['a "quoted", item', "back\\slash\\", "two\nlines", "crème", "cr\r\nlf", '"', "tail\\\""]
    rows = [[i, 7, "06-01-2024", n, "store 1.csv", "2024-01-07T01:02:03.000004"] for i, n in enumerate(names)]
    rows += [[90, "", "06-01-2024", "crème", "s", ""], [91, 7, "06-01-2024", "", "s", ""], [92, 7, " 6-1-2024", "crème", "s", ""],
             [93, 7, "06-01-2024", "no such item", "s", ""], rows[0]]
    with open(tmp_path / "feed.csv", "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerows([HEADER, *rows])
    got = {r.seq: r for r in csv_feed_load(spark, str(tmp_path / "feed.csv"), products_of(spark, names)).collect()}
    assert len(got) == len(names) + 4
    assert [got[i].product_id for i in range(len(names))] == list(range(1, len(names) + 1))
    assert got[0].source_file == "store 1.csv" and got[0].time_id == 20240106 and got[0].total_price == Decimal("2.50")
    assert [got[i].reject_reason for i in (0, 90, 91, 92, 93)] == [
        None, "null_member", "null_item", "bad_date", "unknown_product"]
    assert got[93].customer_id is None and got[93].category is None


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_known_name_of_unknown_items(spark):
    names = ["milk", "silk", "crème fraîche", "whole milk"]
    texts = [" MILC ", "milc", "creme fraiche", "x" * 500, "milk", "😀ilk", "tea", "", None, "  "]
    feed = spark.createDataFrame(
        [(i, i % 2 or None, "bad date", t, "s", None) for i, t in enumerate(texts)] * 2, schemas.PURCHASE_LINES)
    prices = spark.createDataFrame([(" TEA", Decimal("1.00"), datetime.date(2024, 1, 1)), ("tex", None, None)], schemas.PRICE_LIST)
    got = {r.item: r for r in unknown_items(feed, products_of(spark, names), prices).collect()}
    assert got.keys() == {"milc", "creme fraiche", "x" * 500, "😀ilk"}
    assert (got["milc"].lines, got["milc"].members) == (2, 1)
    for item, row in got.items():
        assert (row.distance, row.nearest_name) == min((edits(item, n), n) for n in [*names, "tea"])


def test_names_within_two_edits_are_all_found(spark):
    # Made-up names of few letters, so that many are near each other; very short and empty ones too.
    rng = random.Random(12)
    items, names = ({"".join(rng.choice("abé😀") for _ in range(rng.randrange(9))) for _ in range(150)} for _ in range(2))
    found = names_within(spark.createDataFrame([(i,) for i in items], "item string"), spark.createDataFrame([(n,) for n in names], "name string"))
    want = {(i, n, edits(i, n)) for i in items for n in names if edits(i, n) <= 2}
    assert {tuple(r) for r in found.select("item", "name", "distance").collect()} == want and len(want) > 500


def test_batch_facts_without_a_valid_date_take_the_day_received(spark):
    received = datetime.datetime(2024, 3, 5, 23, 59)
    feed = spark.createDataFrame([(i, None, day, "milk", "s", received) for i, day in enumerate(
        ["06-01-2024", "31-02-2024", None])], schemas.PURCHASE_LINES)
    products = products_of(spark, ["milk"])
    lines = validate_batch(feed, products).withColumn("purchase_date", purchase_day())
    assert {r.transaction_id: r.time_id for r in fact_rows(lines, products).collect()} == {
        0: 20240106, 1: 20240305, 2: 20240305}


def test_new_products_take_the_icon_of_the_first_product_of_their_category(spark):
    old = [(5, "milk", "dairy", Decimal("1.00"), "a", 0, ""), (2, "silk", "dairy", Decimal("1.00"), "b", 0, "")]
    new = new_catalog_rows(
        spark.createDataFrame([("cream",), ("soap",)], "name string"), spark.createDataFrame(old, schemas.PRODUCTS),
        spark.createDataFrame([(n, Decimal("1.00"), datetime.date(2024, 1, 1)) for n in ("cream", "soap")], schemas.PRICE_LIST),
        spark.createDataFrame([(1, "cream", "dairy")], schemas.CATEGORY_KEYWORDS))
    assert {r["name"]: r.img for r in new.collect()} == {"cream": "b", "soap": "\U0001F6D2"}
