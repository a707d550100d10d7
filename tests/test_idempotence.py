"""Reruns change nothing: catalog refresh, dimension upsert, full load; and the CSV reader round trip."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.operators import etl
from cartwise.plans import carts, mining, warehouse
from cartwise.sources.feed import parse_purchases
from cartwise.sources.tables import read_purchase_csv, read_table
from cartwise.streaming import feed_stream
from support import assert_same_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalog_refresh_twice_adds_nothing(spark, small_dir, tmp_path):
    first = warehouse.catalog_refresh(spark, small_dir, out_dir=str(tmp_path / "a"))
    written = spark.read.parquet(str(tmp_path / "a" / "products"))
    second = warehouse.catalog_refresh(spark, small_dir, products=written, out_dir=str(tmp_path / "b"))
    assert _rows(first) == _rows(second)
    old = read_table(spark, small_dir, "products")
    assert first.count() > old.count()
    kept = first.join(old.select("product_id", "name", "price"), ["product_id", "name", "price"])
    assert kept.count() == old.count()


def test_dimension_upsert_twice_changes_nothing(spark, small_dir, tmp_path):
    first = warehouse.customer_dimension_upsert(spark, small_dir, out_dir=str(tmp_path / "a"))
    again = warehouse.customer_dimension_upsert(spark, small_dir, existing=first, out_dir=str(tmp_path / "b"))
    assert _rows(first) == _rows(again)


def test_upsert_replaces_and_keeps(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    new = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    assert _rows(etl.upsert_by_key(old, new, "k")) == [(1, "a"), (2, "B"), (3, "c")]


def test_insert_if_absent_keeps_existing_and_first_incoming(spark):
    from pyspark.sql import functions as F

    old = spark.createDataFrame([(1, "milk")], "k long, v string")
    new = spark.createDataFrame([(1, "other"), (2, "bread"), (2, "bread rolls")], "k long, v string")
    got = _rows(etl.insert_if_absent(old, new, "k", [F.col("v")]))
    assert got == [(2, "bread")]


def test_full_load_rerun_writes_same_rows(spark, small_dir, tmp_path):
    out = str(tmp_path / "wh")
    first = _rows(warehouse.warehouse_full_load(spark, small_dir, out_dir=out))
    second = _rows(warehouse.warehouse_full_load(spark, small_dir, out_dir=out))
    assert first == second
    assert len({r[0] for r in first}) == len(first)
    audit = spark.read.parquet(os.path.join(out, "load_audit"))
    assert audit.count() == 2
    assert spark.read.parquet(os.path.join(out, "dim_time")).count() > 0
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert {r.reject_reason for r in quarantine.select("reject_reason").distinct().collect()} <= {
        "null_member", "null_item", "bad_date", "unpriced_item"}
    lines = read_table(spark, small_dir, "purchase_lines").select("seq").distinct().count()
    assert len(first) + quarantine.count() == lines


def test_incremental_retry_leaves_no_stale_rows(spark, small_dir, tmp_path, monkeypatch):
    state, counts = str(tmp_path / "state"), []
    monkeypatch.setattr(etl, "last_offset", lambda audit: spark.range(1).selectExpr("0L AS offset"))
    for _ in range(2):  # the first run stops before its audit row, so the second loads the same batch
        with monkeypatch.context() as m:
            if not counts:
                def lose_power(*args):
                    raise KeyboardInterrupt
                m.setattr(warehouse, "_audit_row", lose_power)
            try:
                warehouse.incremental_load(spark, small_dir, state_dir=state)
            except KeyboardInterrupt:
                pass
        counts.append([spark.read.parquet(os.path.join(state, t)).count() for t in ("fact_transactions", "quarantine")])
    assert counts[0] == counts[1] and sum(counts[0]) > 0


def test_line_delivered_again_in_a_later_file_loads_once(spark, small_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    feed, products = read_table(spark, small_dir, "purchase_lines").distinct().limit(50), read_table(spark, small_dir, "products")
    for lines in (feed, feed.limit(10)):
        lines.coalesce(1).write.mode("append").parquet(landing)
        counts = feed_stream.run_feed_stream(spark, landing, products, out).toPandas()
    first = spark.read.parquet(landing).select("seq").distinct().count()
    assert counts["lines"].sum() == first == counts["loaded"].sum() + counts["rejected"].sum()
    assert feed_stream.loaded_facts(spark, out).count() == counts["loaded"].sum()


def test_a_batch_works_its_lines_out_once_beside_earlier_batches(spark, small_dir, tmp_path):
    products = read_table(spark, small_dir, "products")
    feed = read_table(spark, small_dir, "purchase_lines").distinct().orderBy("seq").limit(60).collect()
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        seen.add(1)
        return text

    for batch_id, lines in enumerate((feed[:40], feed[30:])):  # ten lines come again
        seen.value = 0
        batch = spark.createDataFrame(lines, schemas.PURCHASE_LINES).withColumn("item_description", counted("item_description"))
        feed_stream._process_batch(batch, batch_id, products, str(tmp_path))
        assert seen.value == len(lines)
    assert feed_stream.file_counts(spark, str(tmp_path)).agg({"lines": "sum"}).first()[0] == len(feed)
    audit = spark.read.parquet(str(tmp_path / "load_audit"))
    assert audit.selectExpr("sum(records_loaded + records_rejected)").first()[0] == len(feed)


def test_csv_reader_round_trip(spark, odd_dir, tmp_path):
    feed = read_table(spark, odd_dir, "purchase_lines")
    path = str(tmp_path / "csv")
    feed.select("seq", "member_number", "purchase_date", "item_description").write.option("header", True).csv(path)
    from_csv = parse_purchases(read_purchase_csv(spark.read, path)).select("seq", "member_id", "purchase_date", "item")
    direct = parse_purchases(feed).select("seq", "member_id", "purchase_date", "item")
    assert_same_rows(from_csv, [tuple(r) for r in direct.collect()])


def test_csv_and_parquet_feeds_load_the_same_facts(spark, small_dir, tmp_path):
    folder = tmp_path / "data"
    folder.mkdir()
    for name in os.listdir(small_dir):
        if name != "purchase_lines.parquet":
            os.symlink(os.path.join(small_dir, name), folder / name)
    feed = read_table(spark, small_dir, "purchase_lines")
    columns = ["seq", "member_number", "purchase_date", "item_description"]
    feed.select(*columns).distinct().write.option("header", True).csv(str(folder / "purchase_lines.csv"))
    # Prices and dates don't depend on the delivery, which CSV files don't state.
    assert _rows(warehouse.load_facts(spark, str(folder))) == _rows(warehouse.load_facts(spark, small_dir))
    products = read_table(spark, small_dir, "products")
    counts = feed_stream.run_feed_stream(spark, str(folder / "purchase_lines.csv"), products, str(tmp_path / "out"), file_format="csv")
    assert counts.agg({"lines": "sum"}).first()[0] == feed.select("seq").distinct().count()


def test_stored_rules_serve_carts_without_reading_facts(spark, small_dir, tmp_path):
    mining.rule_mining_job(spark, small_dir, out_dir=str(tmp_path))
    stored = carts.recommend(spark, small_dir, rules_path=str(tmp_path / "rules"))
    assert not any("fact_transactions" in path for path in stored.inputFiles())
    assert _rows(stored) == _rows(carts.recommend(spark, small_dir))


def test_full_load_audit_ids_stay_unique(spark, small_dir, tmp_path):
    out = str(tmp_path / "wh")
    warehouse.warehouse_full_load(spark, small_dir, out_dir=out)
    warehouse.warehouse_full_load(spark, small_dir, out_dir=out)
    ids = [r.etl_id for r in spark.read.parquet(os.path.join(out, "load_audit")).collect()]
    assert len(ids) == len(set(ids)) == 2
