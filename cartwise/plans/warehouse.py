"""Warehouse jobs: feed parsing, catalog, dimensions, facts, incremental loads and summaries.

Jobs that persist write below ``out_dir`` (by default a new run folder under the
session's shared folder) and return the written table read back.
"""

from __future__ import annotations

import datetime as _dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.operators import etl
from cartwise.plans.common import checkpointed, purchases
from cartwise.session import run_dir
from cartwise.sources.feed import parse_purchases, valid_purchases
from cartwise.sources.sinks import overwrite_partitions, read_if_exists, write_table
from cartwise.sources.tables import read_purchase_csv, read_table
from cartwise.functions.dates import time_id
from cartwise.functions.text import normalize_name

AUDIT_SCHEMA = schemas.LOAD_AUDIT


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or run_dir(spark, job)


def read_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed purchase rows with reject reasons; rejected lines are written to a quarantine folder."""
    rows = purchases(spark, data_dir)
    out = _out(spark, out_dir, "read_purchases")
    rows.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").partitionBy("reject_reason").parquet(
        os.path.join(out, "quarantine"))
    return rows


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog row per distinct feed item name, ids by name order, latest list price."""
    return etl.product_catalog(purchases(spark, data_dir), read_table(spark, data_dir, "price_list"),
                               materialize=checkpointed)


def categorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword category of every catalog product."""
    return etl.categorize_products(read_table(spark, data_dir, "products"),
                                   read_table(spark, data_dir, "category_keywords"))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension of every parsed purchase date."""
    return etl.dim_time(purchases(spark, data_dir))


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the valid feed lines whose item is in the catalog."""
    return etl.fact_rows(valid_purchases(purchases(spark, data_dir)), read_table(spark, data_dir, "products")).drop("item")


def _feed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_lines").select(normalize_name("item_description").alias("name"))


def catalog_refresh(spark: SparkSession, data_dir: str, products: DataFrame | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Add priced feed items missing from the catalog and write the products table.

    ``products`` defaults to the catalog in ``data_dir``; passing the written
    table of an earlier run makes the refresh incremental (a rerun adds nothing).
    """
    current = products if products is not None else read_table(spark, data_dir, "products")
    refreshed = etl.refresh_catalog(_feed_names(spark, data_dir), current,
                                    read_table(spark, data_dir, "price_list"),
                                    read_table(spark, data_dir, "category_keywords"))
    out = os.path.join(_out(spark, out_dir, "catalog"), "products")
    written = write_table(refreshed, out)
    return written.select("product_id", "name", "category", "price", "total_purchases", "keywords")


def customer_dimension_upsert(spark: SparkSession, data_dir: str, existing: DataFrame | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Build the customer dimension from feed members and upsert it into ``existing``."""
    members = read_table(spark, data_dir, "purchase_lines").select(F.col("member_number").alias("customer_id"))
    incoming = etl.dim_customer(members, read_table(spark, data_dir, "customer_profiles"))
    merged = etl.upsert_by_key(existing, incoming, "customer_id")
    return write_table(merged, os.path.join(_out(spark, out_dir, "dim_customer"), "dim_customer"))


def _next_etl_id(audit: DataFrame) -> int:
    return int(audit.agg(F.coalesce(F.max("etl_id"), F.lit(0))).first()[0]) + 1


def _audit_row(spark: SparkSession, etl_id: int, table: str, loaded: int, rejected: int, status: str,
               error: str | None, seconds: float, end_offset: int | None) -> DataFrame:
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame(
        [(etl_id, now, table, loaded, rejected, status, error, float(seconds), end_offset)], AUDIT_SCHEMA)


def warehouse_full_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the whole feed into the star schema and return the written fact rows.

    Steps: parse the feed with its declared schema (once, checkpointed, since
    five outputs read it); quarantine invalid lines with a reason; add new priced
    items to the catalog; write ``dim_customer`` and ``dim_time``; write facts
    partitioned by month; append one audit row.  All outputs are overwritten as a
    whole, so rerunning on the same input writes the same rows.

    Facts are range-partitioned on (month, transaction id) before the write, so
    each task writes one contiguous slice and a month never lands in one task.
    A failed load appends a ``FAILED`` audit row with the error, then re-raises.
    """
    started = time.time()
    out = _out(spark, out_dir, "warehouse")
    audit = read_table(spark, data_dir, "load_audit")
    own = read_if_exists(spark, os.path.join(out, "load_audit"), AUDIT_SCHEMA)
    etl_id = _next_etl_id(audit if own is None else audit.unionByName(own))
    try:
        written, loaded, rejected = _full_load(spark, data_dir, out)
    except Exception as err:
        _audit_row(spark, etl_id, "fact_transactions", 0, 0, "FAILED", str(err), time.time() - started,
                   None).write.mode("append").parquet(os.path.join(out, "load_audit"))
        raise
    _audit_row(spark, etl_id, "fact_transactions", loaded, rejected, "SUCCESS", None,
               time.time() - started, None).write.mode("append").parquet(os.path.join(out, "load_audit"))
    return written.select("transaction_id", "customer_id", "product_id", "time_id", "quantity", "total_price",
                          "discount", "category", "item")


def _full_load(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, int, int]:
    from concurrent.futures import ThreadPoolExecutor

    rows = checkpointed(purchases(spark, data_dir))
    valid = valid_purchases(rows)
    members = valid.select(F.col("member_id").alias("customer_id"))
    side_outputs = {
        "dim_customer": etl.dim_customer(members, read_table(spark, data_dir, "customer_profiles")).write.mode(
            "overwrite"),
        "dim_time": etl.dim_time(rows).write.mode("overwrite"),
    }
    # The side tables do not depend on the catalog and facts, so they are written
    # by concurrent jobs while the catalog refresh and the fact load run.
    with ThreadPoolExecutor(max_workers=len(side_outputs)) as pool:
        pending = [pool.submit(w.parquet, os.path.join(out, name)) for name, w in side_outputs.items()]
        refreshed = etl.refresh_catalog(rows.select(F.col("item").alias("name")),
                                        read_table(spark, data_dir, "products"),
                                        read_table(spark, data_dir, "price_list"),
                                        read_table(spark, data_dir, "category_keywords"))
        catalog = write_table(refreshed, os.path.join(out, "products"))
        month = (F.col("time_id") / 100).cast("int")
        facts = etl.fact_rows(valid, catalog).withColumn("month", month)
        unpriced = valid.join(catalog.select(F.col("name").alias("item")), "item", "left_anti").withColumn(
            "reject_reason", F.lit("unpriced_item")).select(*rows.columns)
        quarantined = rows.filter(F.col("reject_reason").isNotNull()).unionByName(unpriced)
        quarantined.write.mode("overwrite").partitionBy("reject_reason").parquet(os.path.join(out, "quarantine"))
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        fact_path = os.path.join(out, "fact_transactions")
        facts.repartitionByRange(parts, "month", "transaction_id").write.mode("overwrite").partitionBy(
            "month").parquet(fact_path)
        for p in pending:
            p.result()
    written = spark.read.parquet(fact_path)
    loaded = written.count()
    return written, loaded, rows.count() - loaded


def incremental_load(spark: SparkSession, data_dir: str, batch_size: int = 1000,
                     state_dir: str | None = None) -> DataFrame:
    """Load the next ``batch_size`` unread feed lines after the last recorded offset.

    The offset comes from the input audit log plus the audit rows this loader
    wrote to ``state_dir``.  Loaded facts go to a partition named after the
    batch's start offset (overwritten on retry), rejected lines to quarantine with
    their reason, then one audit row records counts and the end offset.  A run
    that fails records a ``FAILED`` audit row with the error and no offset, so
    the restart reads the same batch and overwrites its partitions.
    """
    started = time.time()
    state = _out(spark, state_dir, "incremental")
    audit_path = os.path.join(state, "load_audit")
    audit = read_table(spark, data_dir, "load_audit")
    own = read_if_exists(spark, audit_path, AUDIT_SCHEMA)
    if own is not None:
        audit = audit.unionByName(own)
    etl_id = _next_etl_id(audit)
    try:
        offset = int(etl.last_offset(audit).first()["offset"])
        products = read_table(spark, data_dir, "products")
        batch = etl.next_batch(read_table(spark, data_dir, "purchase_lines"), offset, batch_size)
        checked = etl.validate_batch(batch, products).withColumn("batch_offset", F.lit(offset)).persist()
        loaded = checked.filter(F.col("reject_reason").isNull()).withColumn("purchase_date", etl.purchase_day())
        facts = etl.fact_rows(loaded, products).withColumn("batch_offset", F.lit(offset))
        # A batch replaces its own folders even when it has no rows for one of them, so a retry leaves nothing stale.
        for name, rows in (("fact_transactions", facts), ("quarantine", checked.filter(F.col("reject_reason").isNotNull()))):
            rows.drop("batch_offset").write.mode("overwrite").parquet(os.path.join(state, name, f"batch_offset={offset}"))
        result = etl.batch_counts(checked, offset).first()
        checked.unpersist()
    except Exception as err:
        _audit_row(spark, etl_id, "fact_transactions", 0, 0, "FAILED", str(err), time.time() - started,
                   None).write.mode("append").parquet(audit_path)
        raise
    _audit_row(spark, etl_id, "fact_transactions", result["records_loaded"], result["records_rejected"], "SUCCESS",
               None, time.time() - started, result["end_offset"]).write.mode("append").parquet(audit_path)
    return spark.createDataFrame([tuple(result)], "records_read long, records_loaded long, "
                                                  "records_rejected long, end_offset long")


def csv_feed_load(spark: SparkSession, csv_path: str, products: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load delivered CSV files (a file or a folder, with the columns of the feed table) and account for every line.

    Loaded lines are written as facts, all others to quarantine with their reason.
    Returns both, read back: one row per ``seq``, with ``reject_reason`` null if it was loaded.
    """
    out = _out(spark, out_dir, "csv_feed")
    lines = checkpointed(etl.placed_lines(
        parse_purchases(read_purchase_csv(spark.read, csv_path, schemas.PURCHASE_LINES)), products))
    facts = write_table(valid_purchases(lines).select(
        F.col("seq").alias("transaction_id"), F.col("member_id").alias("customer_id"), "product_id",
        time_id("purchase_date").alias("time_id"), F.lit(1).cast("long").alias("quantity"), "total_price",
        F.lit(0).cast("decimal(18,2)").alias("discount"), "category", "source_file"), os.path.join(out, "fact_transactions"))
    rejected = write_table(lines.filter(F.col("reject_reason").isNotNull()).select(
        "seq", "source_file", "member_id", "purchase_date", "item", "reject_reason"), os.path.join(out, "quarantine"))
    loaded = facts.select(F.col("transaction_id").alias("seq"), "source_file", "customer_id", "product_id", "time_id",
                          "total_price", "category", F.lit(None).cast("string").alias("reject_reason"))
    return loaded.unionByName(rejected.select("seq", "source_file", "reject_reason"), allowMissingColumns=True)


def price_restatement_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restate every sale at the list price in force on its purchase day, and write the differences."""
    restated = etl.restate_prices(read_table(spark, data_dir, "fact_transactions"), read_table(spark, data_dir, "products"),
                                  read_table(spark, data_dir, "price_list"))
    return write_table(restated, os.path.join(_out(spark, out_dir, "restated_facts"), "restated_facts"))


def unknown_item_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items that no load can place, with the lines lost to each and the nearest known name."""
    return etl.unknown_items(read_table(spark, data_dir, "purchase_lines"), read_table(spark, data_dir, "products"),
                             read_table(spark, data_dir, "price_list"))


def etl_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten latest load runs and each table's last successful load."""
    return etl.etl_history(read_table(spark, data_dir, "load_audit"))


def daily_sales_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the daily sales summary from all facts, overwriting the summary table."""
    summary = etl.daily_sales(read_table(spark, data_dir, "fact_transactions"))
    return write_table(summary, os.path.join(_out(spark, out_dir, "daily_sales"), "agg_daily_sales"))


def _delivery_facts(spark: SparkSession, data_dir: str, day: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Touched dates and loadable fact rows of the feed lines received on ``day``.

    The arrival-day range filter is applied to the raw feed, before the copy
    collapse (copies share their arrival time), so it reaches the Parquet scan.
    """
    start = _dt.datetime.combine(day, _dt.time())
    raw = read_table(spark, data_dir, "purchase_lines").filter(
        (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + _dt.timedelta(days=1))))
    valid = valid_purchases(parse_purchases(raw))
    touched = valid.select(F.col("purchase_date").alias("date")).distinct()
    products = read_table(spark, data_dir, "products")
    catalog = etl.refresh_catalog(valid.select(F.col("item").alias("name")), products,
                                  read_table(spark, data_dir, "price_list"),
                                  read_table(spark, data_dir, "category_keywords"))
    return touched, etl.fact_rows(valid, catalog)


def latest_delivery_day(spark: SparkSession, data_dir: str) -> _dt.date:
    """The day of the most recent feed delivery."""
    return read_table(spark, data_dir, "purchase_lines").agg(F.max(F.to_date("received_at"))).first()[0]


def _month(date_col: str = "date"):
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def daily_sales_late_update(spark: SparkSession, data_dir: str, delivery_day: _dt.date | str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Recompute daily sales only for the dates touched by one delivery of feed lines.

    The stored summary is partitioned by month (a date-level layout would be
    hundreds of one-row folders).  A touched month is rewritten as its stored
    rows of untouched dates, unchanged, plus the recomputed rows of the touched
    dates; the merge is materialized before the month partitions are replaced,
    so the overwrite never reads the files it replaces.  Returns the recomputed
    rows.
    """
    day = _dt.date.fromisoformat(str(delivery_day)) if delivery_day else latest_delivery_day(spark, data_dir)
    out = os.path.join(_out(spark, out_dir, "daily_sales"), "agg_daily_sales")
    facts = read_table(spark, data_dir, "fact_transactions")
    if read_if_exists(spark, out) is None:
        summary = etl.daily_sales(facts).withColumn("month", _month())
        summary.repartition("month").write.mode("overwrite").partitionBy("month").parquet(out)
    touched, new_facts = _delivery_facts(spark, data_dir, day)
    touched = checkpointed(touched.withColumn("month", _month()))
    cols = ["customer_id", "product_id", "time_id", "quantity", "total_price", "category"]
    # The dates as literals let the scan skip all other facts; a delivery touches at most the days of the calendar.
    days = [int(f"{r.date:%Y%m%d}") for r in touched.select("date").distinct().collect()]
    all_facts = facts.filter(F.col("time_id").isin(days)).select(*cols).unionByName(new_facts.select(*cols))
    dates = F.broadcast(touched.select("date"))
    recomputed = etl.daily_sales(all_facts).join(dates, "date", "left_semi").withColumn("month", _month())
    stored = spark.read.parquet(out)
    kept = stored.join(F.broadcast(touched.select("month").distinct()), "month", "left_semi").join(
        dates, "date", "left_anti")
    merged = checkpointed(kept.unionByName(recomputed.select(*stored.columns)))
    overwrite_partitions(merged.repartition("month"), out, ["month"])
    return spark.read.parquet(out).join(dates, "date", "left_semi").select(
        "date", "category", "total_sales", "total_quantity", "unique_customers", "avg_transaction")


__all__ = [
    "read_purchases", "product_catalog", "categorize_products", "dim_time", "load_facts", "catalog_refresh",
    "customer_dimension_upsert", "warehouse_full_load", "incremental_load", "csv_feed_load",
    "price_restatement_run", "unknown_item_review", "etl_history",
    "daily_sales_refresh", "daily_sales_late_update",
]


# DuckDB oracles of the jobs above, over the raw tables.
def _norm_sql(col: str) -> str:
    return rf"lower(nullif(regexp_replace({col}, '^\s+|\s+$', '', 'g'), ''))"


def _title_sql(col: str) -> str:
    trimmed = rf"nullif(regexp_replace({col}, '^\s+|\s+$', '', 'g'), '')"
    return (f"CASE WHEN {trimmed} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower({trimmed}),"
            " ' '), lambda w: upper(w[1]) || w[2:]), ' ')"
            " END")


def _time_id_sql(col: str) -> str:
    return f"(year({col}) * 10000 + month({col}) * 100 + day({col}))::INTEGER"


LATEST_PRICES_SQL = f"""
SELECT name, price FROM (
  SELECT {_norm_sql('item')} AS name, price,
         row_number() OVER (PARTITION BY {_norm_sql('item')} ORDER BY effective_from DESC, price DESC) AS rn
  FROM price_list WHERE price IS NOT NULL)
WHERE rn = 1 AND name IS NOT NULL
"""

LATEST_PROFILES_SQL = f"""
SELECT customer_id, age_group, location, customer_segment, registration_date, last_updated FROM (
  SELECT customer_id, age_group, {_title_sql('location')} AS location, customer_segment, registration_date,
         last_updated,
         row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC, age_group DESC NULLS LAST,
                            {_title_sql('location')} DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
  FROM customer_profiles WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""

PRODUCT_CATALOG_SQL = """
WITH typed AS ({purchases}),
names AS (SELECT DISTINCT item AS name FROM typed WHERE item IS NOT NULL),
prices AS ({prices})
SELECT row_number() OVER (ORDER BY n.name) AS product_id, n.name, pr.price, 0 AS total_purchases,
       translate(n.name, '/-', '  ') AS keywords
FROM names n LEFT JOIN prices pr ON pr.name = n.name
"""

CATEGORIZE_PRODUCTS_SQL = """
SELECT p.product_id, p.name, coalesce(arg_min(k.category, k.priority), 'other') AS category
FROM products p LEFT JOIN category_keywords k ON contains(lower(p.name), k.keyword)
GROUP BY p.product_id, p.name
"""

DIM_TIME_SQL = f"""
WITH typed AS ({{purchases}})
SELECT {_time_id_sql('d')} AS time_id, d AS date, 0 AS hour, day(d) AS day, month(d) AS month, year(d) AS year,
       dayname(d) AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT purchase_date AS d FROM typed WHERE purchase_date IS NOT NULL)
"""

LOAD_FACTS_SQL = f"""
WITH typed AS ({{purchases}})
SELECT t.seq AS transaction_id, t.member_id AS customer_id, p.product_id, {_time_id_sql('t.purchase_date')} AS time_id,
       1 AS quantity, p.price AS total_price, 0 AS discount, p.category
FROM typed t JOIN products p ON {_norm_sql('p.name')} = t.item
WHERE t.reject_reason IS NULL
"""

CATALOG_REFRESH_SQL = f"""
WITH feed AS (SELECT DISTINCT {_norm_sql('item_description')} AS name FROM purchase_lines),
known AS (SELECT {_norm_sql('name')} AS name FROM products),
prices AS ({{prices}}),
new AS (SELECT f.name, pr.price FROM feed f JOIN prices pr ON pr.name = f.name
        WHERE f.name IS NOT NULL AND f.name NOT IN (SELECT name FROM known WHERE name IS NOT NULL)),
base AS (SELECT coalesce(max(product_id), 0) AS b FROM products),
cat AS (SELECT n.name, coalesce(arg_min(k.category, k.priority), 'other') AS category
        FROM new n LEFT JOIN category_keywords k ON contains(n.name, k.keyword) GROUP BY n.name)
SELECT product_id, name, category, price, total_purchases, keywords FROM products
UNION ALL
SELECT b + row_number() OVER (ORDER BY n.name), n.name, c.category, n.price, 0, translate(n.name, '/-', '  ')
FROM new n JOIN cat c ON c.name = n.name, base
"""

PRICE_RESTATEMENT_SQL = f"""
WITH prices AS (SELECT {_norm_sql('item')} AS name, effective_from, max(price) AS price FROM price_list
                WHERE price IS NOT NULL GROUP BY ALL),
hits AS (SELECT f.transaction_id, arg_max(q.price, q.effective_from) AS list_price
         FROM fact_transactions f JOIN products p ON p.product_id = f.product_id JOIN prices q ON q.name = p.name
         WHERE q.effective_from <= strptime(f.time_id::VARCHAR, '%Y%m%d')::DATE GROUP BY f.transaction_id),
r AS (SELECT f.transaction_id, h.list_price, f.total_price,
             h.list_price * f.quantity * CASE WHEN f.total_price < 0 THEN -1 ELSE 1 END AS restated_total
      FROM fact_transactions f LEFT JOIN hits h USING (transaction_id))
SELECT transaction_id, list_price, restated_total, total_price - restated_total AS difference FROM r
"""

CUSTOMER_DIMENSION_SQL = """
WITH prof AS ({profiles})
SELECT m.customer_id, 'Customer_' || m.customer_id AS customer_name, p.age_group, p.location, p.customer_segment,
       p.registration_date, p.last_updated
FROM (SELECT DISTINCT member_number AS customer_id FROM purchase_lines WHERE member_number IS NOT NULL) m
LEFT JOIN prof p ON p.customer_id = m.customer_id
"""

WAREHOUSE_FULL_LOAD_SQL = f"""
WITH typed AS ({{purchases}}), catalog AS ({{catalog}})
SELECT t.seq AS transaction_id, t.member_id AS customer_id, c.product_id, {_time_id_sql('t.purchase_date')} AS time_id,
       1 AS quantity, c.price AS total_price, 0 AS discount, c.category, t.item
FROM typed t JOIN catalog c ON {_norm_sql('c.name')} = t.item
WHERE t.reject_reason IS NULL
"""

INCREMENTAL_LOAD_SQL = f"""
WITH off AS (SELECT coalesce(max(end_offset), 0) AS o FROM load_audit
             WHERE status = 'SUCCESS' AND table_name = 'fact_transactions'),
batch AS (SELECT DISTINCT seq, item_description FROM purchase_lines, off WHERE seq > off.o ORDER BY seq LIMIT 1000),
known AS (SELECT DISTINCT {_norm_sql('name')} AS item FROM products WHERE name IS NOT NULL),
checked AS (SELECT seq, {_norm_sql('item_description')} AS item FROM batch)
SELECT count(*) AS records_read,
       count(*) FILTER (WHERE item IN (SELECT item FROM known)) AS records_loaded,
       count(*) FILTER (WHERE item IS NULL OR item NOT IN (SELECT item FROM known)) AS records_rejected,
       coalesce((SELECT max(seq) FROM checked), (SELECT o FROM off)) AS end_offset
FROM checked
"""

ETL_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY a.load_date DESC, a.etl_id DESC) AS rank, a.etl_id, a.load_date, a.table_name,
       a.records_loaded, a.records_rejected, a.status, a.error_message, a.duration_seconds, s.last_success
FROM load_audit a LEFT JOIN (SELECT table_name, max(load_date) AS last_success FROM load_audit
                             WHERE status = 'SUCCESS' GROUP BY table_name) s ON s.table_name = a.table_name
ORDER BY rank LIMIT 10
"""

DAILY_SALES_SQL = """
SELECT strptime(time_id::VARCHAR, '%Y%m%d')::DATE AS date, category, sum(total_price) AS total_sales,
       sum(quantity) AS total_quantity, count(DISTINCT customer_id) AS unique_customers,
       avg(total_price::DOUBLE) AS avg_transaction
FROM fact_transactions GROUP BY ALL
"""

DAILY_SALES_LATE_UPDATE_SQL = f"""
WITH typed AS ({{purchases}}), catalog AS ({{catalog}}),
day AS (SELECT max(received_at)::DATE AS d FROM purchase_lines),
delivery AS (SELECT t.* FROM typed t, day WHERE t.received_at::DATE = day.d AND t.reject_reason IS NULL),
touched AS (SELECT DISTINCT purchase_date AS date FROM delivery),
new_facts AS (SELECT d.member_id AS customer_id, c.product_id, {_time_id_sql('d.purchase_date')} AS time_id,
                     1 AS quantity, c.price AS total_price, c.category
              FROM delivery d JOIN catalog c ON {_norm_sql('c.name')} = d.item),
all_facts AS (SELECT customer_id, product_id, time_id, quantity, total_price, category FROM fact_transactions
              UNION ALL SELECT * FROM new_facts)
SELECT strptime(time_id::VARCHAR, '%Y%m%d')::DATE AS date, category, sum(total_price) AS total_sales,
       sum(quantity) AS total_quantity, count(DISTINCT customer_id) AS unique_customers,
       avg(total_price::DOUBLE) AS avg_transaction
FROM all_facts WHERE strptime(time_id::VARCHAR, '%Y%m%d')::DATE IN (SELECT date FROM touched)
GROUP BY ALL
"""


def oracle(name: str) -> str:
    """The DuckDB oracle of one warehouse job, with its shared parts filled in."""
    from cartwise.sources.feed import PURCHASES_SQL

    catalog = CATALOG_REFRESH_SQL.format(prices=LATEST_PRICES_SQL)
    parts = {"purchases": PURCHASES_SQL, "prices": LATEST_PRICES_SQL, "profiles": LATEST_PROFILES_SQL,
             "catalog": catalog}
    templates = {
        "read_purchases": PURCHASES_SQL, "product_catalog": PRODUCT_CATALOG_SQL,
        "categorize_products": CATEGORIZE_PRODUCTS_SQL, "dim_time": DIM_TIME_SQL, "load_facts": LOAD_FACTS_SQL,
        "catalog_refresh": CATALOG_REFRESH_SQL, "customer_dimension_upsert": CUSTOMER_DIMENSION_SQL,
        "warehouse_full_load": WAREHOUSE_FULL_LOAD_SQL, "incremental_load": INCREMENTAL_LOAD_SQL,
        "price_restatement_run": PRICE_RESTATEMENT_SQL, "etl_history": ETL_HISTORY_SQL, "daily_sales_refresh": DAILY_SALES_SQL,
        "daily_sales_late_update": DAILY_SALES_LATE_UPDATE_SQL,
    }
    sql = templates[name]
    return sql if name == "read_purchases" else sql.format(**parts)
