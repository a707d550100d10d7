"""The report run writes what its single jobs return; the dashboard's series come from the same carts and facts."""

from __future__ import annotations

from cartwise.plans import carts, mining, reports
from support import assert_same_rows, duck


def test_report_run_writes_the_tables_of_the_single_jobs(spark, small_dir, tmp_path):
    index = {r.table: r for r in reports.report_tables_run(spark, small_dir, str(tmp_path)).collect()}
    assert {"dataset_summary", "top_items", "rule_bands", "rule_network", "association_rules"} <= set(index)
    single = {name: getattr(reports, name) for name in index if hasattr(reports, name)}
    assert len(single) >= 12
    for name, job in single.items():
        written = spark.read.parquet(f"{tmp_path}/{name}")
        assert index[name].rows == written.count()
        assert_same_rows(written, [tuple(r) for r in job(spark, small_dir).select(*written.columns).collect()])
    rules = spark.read.parquet(f"{tmp_path}/association_rules")
    assert_same_rows(rules, [tuple(r) for r in mining.association_rules_by_customer(spark, small_dir).select(*rules.columns).collect()])


def test_dashboard_series(spark, small_dir):
    clusters = spark.createDataFrame([(0, "Budget", 7, 12.5), (1, "Regular", 3, 80.0)], "cluster int, segment string, size long, avg_spent double")
    feed = reports.dashboard_feed(spark, small_dir, clusters).persist()
    assert feed.columns == ["cart_id", "series", "rank", "label", "x", "y"]
    first = carts.recommend(spark, small_dir).where("rank <= 5").selectExpr("cart_id", "rank", "item", "double(rank)", "confidence_pct")
    assert_same_rows(feed.where("series = 'top_confidence'").select("cart_id", "rank", "label", "x", "y"), [tuple(r) for r in first.collect()])
    points = feed.where("series = 'support_lift'")
    assert points.count() >= first.count() and points.where("rank > 10 or y <= 0 or x <= 0 or x > 100").count() == 0
    sales = duck(small_dir).execute("""
        SELECT row_number() OVER (ORDER BY sum(total_price) DESC, category), category, sum(total_price)::DOUBLE
        FROM fact_transactions WHERE category IS NOT NULL GROUP BY category ORDER BY 1 LIMIT 10""").fetchall()
    for series, length in (("top_categories", 10), ("category_share", 6)):
        assert_same_rows(feed.where(f"series = '{series}'").select("rank", "label", "y"), sales[:length])
    assert_same_rows(feed.where("series = 'clusters'").select("cart_id", "rank", "label", "x", "y"),
                     [(None, 1, "Budget", 12.5, 7.0), (None, 2, "Regular", 80.0, 3.0)])
