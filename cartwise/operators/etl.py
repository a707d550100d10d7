"""Warehouse loading: catalog, dimensions, facts, incremental batches and audit rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.dates import date_of_time_id, parse_day_first, time_id, weekday_name
from cartwise.functions.ranking import CATALOG_ROWS, bounded_broadcast, global_rank
from cartwise.functions.text import keyword_text, normalize_name, title_case
from cartwise.operators.catalog import categorize, latest_prices

NULL_ITEM, UNKNOWN_PRODUCT = "null_item", "unknown_product"


def product_catalog(purchases: DataFrame, price_list: DataFrame, materialize=None) -> DataFrame:
    """One catalog row per distinct item name of the typed feed.

    Ids are the rank of the name in code-point order (a distributed global rank),
    prices come from the latest price-list row, purchases start at 0.
    ``materialize`` (for example a checkpoint) is applied to the distinct names,
    which the rank reads twice.
    """
    keep = materialize or (lambda df: df)
    names = keep(purchases.filter(F.col("item").isNotNull()).select(F.col("item").alias("name")).distinct())
    ranked = global_rank(names, [F.col("name")], "product_id")
    return ranked.join(latest_prices(price_list), "name", "left").select(
        F.col("product_id").cast("long"), "name", "price",
        F.lit(0).cast("long").alias("total_purchases"), keyword_text("name").alias("keywords"),
    )


def categorize_products(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """Category of each catalog product by its highest-priority contained keyword, else ``other``."""
    return categorize(products.select("product_id", "name"), keywords).select("product_id", "name", "category")


def dim_time(purchases: DataFrame) -> DataFrame:
    """One row per distinct parsed purchase date with calendar parts and a weekend flag."""
    dates = purchases.filter(F.col("purchase_date").isNotNull()).select(F.col("purchase_date").alias("date")).distinct()
    return dates.select(
        time_id("date").alias("time_id"), "date", F.lit(0).alias("hour"),
        F.dayofmonth("date").alias("day"), F.month("date").alias("month"), F.year("date").alias("year"),
        weekday_name("date").alias("day_of_week"), (F.weekday("date") >= 5).alias("is_weekend"),
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """The newest profile version per customer, location normalized to title case.

    Newest ``last_updated`` wins; among tied versions the greatest
    ``(age_group, location, customer_segment)`` with nulls lowest.  A partial
    ``max_by`` per customer, so repeated versions collapse before the shuffle.
    """
    rows = profiles.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "age_group", title_case("location").alias("location"), "customer_segment",
        "registration_date", "last_updated",
    )
    best = rows.groupBy("customer_id").agg(
        F.max_by(
            F.struct("age_group", "location", "customer_segment", "registration_date", "last_updated"),
            F.struct("last_updated", "age_group", "location", "customer_segment"),
        ).alias("p")
    )
    return best.select("customer_id", "p.*")


def dim_customer(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customer dimension: distinct members merged with their latest profile version."""
    ids = members.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ids.join(latest_profiles(profiles), "customer_id", "left").select(
        "customer_id",
        F.concat(F.lit("Customer_"), F.col("customer_id").cast("string")).alias("customer_name"),
        "age_group", "location", "customer_segment", "registration_date", "last_updated",
    )


def upsert_by_key(existing: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Merge ``incoming`` into ``existing`` by ``key``: incoming rows replace, others stay."""
    if existing is None:
        return incoming
    kept = existing.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: str, order: list | None = None) -> DataFrame:
    """Rows of ``incoming`` whose key is new; the first of two incoming duplicates wins."""
    w = Window.partitionBy(key).orderBy(*(order or [F.lit(1)]))
    first = incoming.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return first.join(existing.select(key), key, "left_anti")


def new_catalog_rows(feed_names: DataFrame, products: DataFrame, price_list: DataFrame,
                     keywords: DataFrame) -> DataFrame:
    """Catalog rows for feed names not yet in ``products`` and with a known price.

    Ids continue from the catalog's largest id in code-point order of the name;
    the category follows the keyword rules, and the icon is that of the category's first product.
    """
    known = products.select(normalize_name("name").alias("name"))
    names = feed_names.filter(F.col("name").isNotNull()).distinct().join(known, "name", "left_anti")
    priced = names.join(latest_prices(price_list), "name", "inner")
    ranked = global_rank(priced, [F.col("name")], "_rank")
    top = products.agg(F.coalesce(F.max("product_id"), F.lit(0)).alias("_base"))
    icons = products.filter(F.col("category").isNotNull() & F.col("img").isNotNull()).groupBy("category").agg(
        F.min_by("img", "product_id").alias("img")
    )
    rows = ranked.crossJoin(F.broadcast(top)).select(
        (F.col("_base") + F.col("_rank")).cast("long").alias("product_id"), "name", "price",
    )
    return categorize(rows, keywords).join(icons, "category", "left").select(
        "product_id", "name", "category", "price", F.coalesce("img", F.lit("\U0001F6D2")).alias("img"),
        F.lit(0).cast("long").alias("total_purchases"), keyword_text("name").alias("keywords"),
    )


def refresh_catalog(feed_names: DataFrame, products: DataFrame, price_list: DataFrame,
                    keywords: DataFrame) -> DataFrame:
    """The catalog after adding new priced feed names; existing rows unchanged."""
    cols = ["product_id", "name", "category", "price", "img", "total_purchases", "keywords"]
    return products.select(*cols).unionByName(new_catalog_rows(feed_names, products, price_list, keywords))


def fact_rows(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows of typed lines by exact (normalized) name lookup; unmatched lines drop.

    ``transaction_id`` is the source ``seq``, quantity 1, price from the catalog.
    """
    catalog = products.select(
        normalize_name("name").alias("item"), "product_id", F.col("price").alias("_price"), F.col("category")
    )
    return lines.join(catalog, "item", "inner").select(
        F.col("seq").alias("transaction_id"),
        F.col("member_id").alias("customer_id"),
        "product_id",
        time_id("purchase_date").alias("time_id"),
        F.lit(1).cast("long").alias("quantity"),
        (F.col("_price") * F.lit(1)).cast("decimal(18,2)").alias("total_price"),
        F.lit(0).cast("decimal(18,2)").alias("discount"),
        "category",
        "item",
    )


def placed_lines(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every typed line with its product, or with the reason why it can't be loaded.

    Products are found as for :func:`fact_rows`, and a valid line without one is ``unknown_product``.
    """
    catalog = products.select(normalize_name("name").alias("item"), "product_id", F.col("price").alias("total_price"),
                              "category")
    unknown = F.when(F.col("product_id").isNull(), F.lit(UNKNOWN_PRODUCT))
    return purchases.join(catalog, "item", "left").withColumn("reject_reason", F.coalesce("reject_reason", unknown))


def prices_in_force(products: DataFrame, price_list: DataFrame) -> DataFrame:
    """The list prices of each product with the days on which they applied.

    A price applies from ``from_day`` until the day before ``to_day`` (``yyyymmdd``), when the
    next one follows.  Of several prices from one day the highest holds.
    """
    prices = price_list.filter(F.col("price").isNotNull()).groupBy(
        normalize_name("item").alias("name"), time_id("effective_from").alias("from_day")).agg(
        F.max("price").alias("list_price"))
    following = F.lead("from_day").over(Window.partitionBy("name").orderBy("from_day"))
    return prices.withColumn("to_day", F.coalesce(following, F.lit(99_991_232))).join(
        products.select("product_id", "name"), "name").select("product_id", "from_day", "to_day", "list_price")


def restate_prices(facts: DataFrame, products: DataFrame, price_list: DataFrame) -> DataFrame:
    """Each fact at the list price of its day, and by how much the booked total differs.

    At most one price applies to a fact, so the join never multiplies rows.  The price
    table is broadcast if it is small, and a product that sells very often then needs no shuffle.
    """
    prices = bounded_broadcast(prices_in_force(products, price_list)).withColumnRenamed("product_id", "_product")
    applies = ((F.col("product_id") == F.col("_product")) & (F.col("time_id") >= F.col("from_day"))
               & (F.col("time_id") < F.col("to_day")))
    amount = (F.col("list_price") * F.col("quantity")).cast("decimal(28,2)")
    restated = F.when(F.col("total_price") < 0, -F.abs(amount)).otherwise(amount)
    return facts.select("transaction_id", "product_id", "time_id", "quantity", "total_price").join(
        prices, applies, "left").select(
        "transaction_id", "list_price", restated.cast("decimal(28,2)").alias("restated_total"),
        (F.col("total_price") - restated).cast("decimal(28,2)").alias("difference"))


def unknown_items(feed: DataFrame, products: DataFrame, price_list: DataFrame) -> DataFrame:
    """Feed items that no load can place, the lines lost to each, and the nearest known name.

    Known are the catalog names and the priced names of the price list.  Lines are
    counted per item first, so only distinct unknown items are looked up.  A slip of the
    pen is found by the part of the name that it left whole (:func:`names_within`); only
    items that resemble no known name are compared with all of them.
    """
    known = products.select("name").union(
        price_list.filter(F.col("price").isNotNull()).select(normalize_name("item"))).filter(
        F.col("name").isNotNull()).distinct()
    lines = feed.select("seq", "member_number", normalize_name("item_description").alias("item")).filter(
        F.col("item").isNotNull()).distinct()
    unknown = lines.join(known, F.col("item") == F.col("name"), "left_anti").groupBy("item").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("member_number").alias("members"))
    best = F.min(F.struct("distance", "name")).alias("_nearest")
    near = names_within(unknown.select("item"), known).groupBy("item").agg(best)
    far = unknown.select("item").join(near, "item", "left_anti").crossJoin(bounded_broadcast(known)).withColumn(
        "distance", F.levenshtein("item", "name"))
    nearest = near.unionByName(far.groupBy("item").agg(best))
    return unknown.join(nearest, "item", "left").select(
        "item", "lines", "members", F.col("_nearest.name").alias("nearest_name"), F.col("_nearest.distance").alias("distance"))


def names_within(items: DataFrame, names: DataFrame, edits: int = 2) -> DataFrame:
    """``item, name, distance`` of all pairs at most ``edits`` single-letter edits apart; a pair may come several times.

    A name is cut into one part more than there may be edits, so one part at least stands
    unchanged in the item, shifted by no more letters than there are edits.  Items and
    names therefore meet by equal parts and the name's length, and only such pairs are compared.
    """
    cut = ["*", f"int(size * part div {edits + 1}) as start", f"int(size * (part + 1) div {edits + 1}) as stop"]
    parts = f"explode(sequence(0, {edits})) as part"
    by_name = names.selectExpr("name", "length(name) as size", parts).selectExpr(*cut).selectExpr(
        "name", "size", "part", "substring(name, start + 1, stop - start) as letters")
    sizes = f"explode(sequence(greatest(length(item) - {edits}, 0), length(item) + {edits})) as size"
    by_item = items.selectExpr("item", sizes).selectExpr("*", parts).selectExpr(*cut).selectExpr(
        "*", f"explode(sequence(start - {edits}, start + {edits})) as place").where(
        "place >= 0 and place + stop - start <= length(item)").selectExpr(
        "item", "size", "part", "substring(item, place + 1, stop - start) as letters")
    return by_item.join(by_name, ["size", "part", "letters"]).select(
        "item", "name", F.levenshtein("item", "name", edits).alias("distance")).where("distance >= 0")


def next_batch(purchases_raw: DataFrame, offset_value: int, batch_size: int) -> DataFrame:
    """The ``batch_size`` smallest distinct ``seq`` lines above ``offset_value``.

    First the batch's last ``seq`` is found from the ``seq`` column alone
    (distinct values, then a top-k that keeps ``batch_size`` values per
    partition) and brought back as one number; then only lines in
    ``(offset, last]`` are read, a literal range that reaches the Parquet scan
    and its row-group statistics, and their copies collapse.
    """
    unread = purchases_raw.filter(F.col("seq") > F.lit(offset_value))
    last = unread.select("seq").distinct().orderBy("seq").limit(batch_size).agg(F.max("seq")).first()[0]
    if last is None:
        return unread.filter(F.lit(False))
    return unread.filter(F.col("seq") <= F.lit(last)).dropDuplicates(["seq"])


def validate_batch(batch: DataFrame, products: DataFrame) -> DataFrame:
    """Batch lines with ``reject_reason``: ``null_item``, ``unknown_product`` or null to load."""
    catalog = products.select(normalize_name("name").alias("item"), F.lit(True).alias("_known")).distinct()
    typed = batch.select(
        "seq", F.col("member_number").alias("member_id"), "purchase_date",
        normalize_name("item_description").alias("item"), "source_file", "received_at",
    )
    checked = typed.join(bounded_broadcast(catalog, CATALOG_ROWS), "item", "left")
    reason = F.when(F.col("item").isNull(), NULL_ITEM).when(F.col("_known").isNull(), UNKNOWN_PRODUCT)
    return checked.withColumn("reject_reason", reason).drop("_known")


def purchase_day() -> Column:
    """The day of a checked line: its purchase date, or the day it was received if that is no valid date."""
    return F.coalesce(parse_day_first("purchase_date"), F.to_date("received_at"))


def batch_counts(checked: DataFrame, offset_value: int) -> DataFrame:
    """One row: read, loaded and rejected counts and the batch's end offset."""
    return checked.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("records_loaded"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("records_rejected"),
        F.coalesce(F.max("seq"), F.lit(offset_value)).cast("long").alias("end_offset"),
    )


def last_offset(audit: DataFrame, table_name: str = "fact_transactions") -> DataFrame:
    """One row: the largest recorded ``end_offset`` of a successful load of ``table_name`` (0 if none)."""
    return audit.filter((F.col("status") == "SUCCESS") & (F.col("table_name") == table_name)).agg(
        F.coalesce(F.max("end_offset"), F.lit(0)).cast("long").alias("offset")
    )


def etl_history(audit: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest load runs with the last successful load time of their table."""
    order = [F.col("load_date").desc(), F.col("etl_id").desc()]
    latest = audit.orderBy(*order).limit(k)
    success = audit.filter(F.col("status") == "SUCCESS").groupBy("table_name").agg(
        F.max("load_date").alias("last_success")
    )
    return latest.join(success, "table_name", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "etl_id", "load_date", "table_name", "records_loaded", "records_rejected", "status",
        "error_message", "duration_seconds", "last_success",
    )


def daily_sales(facts: DataFrame) -> DataFrame:
    """Per (date, category): sales, quantity, distinct customers and mean line price."""
    return facts.groupBy(date_of_time_id("time_id").alias("date"), "category").agg(
        F.sum("total_price").cast("decimal(28,2)").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.avg(F.col("total_price").cast("double")).alias("avg_transaction"),
    )
