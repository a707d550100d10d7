"""Cart state from add/remove events, and heuristic cart scoring.

Cart state: per (cart, product) line, ``add`` raises the quantity by 1 and
``remove`` lowers it by 1, never below 0, in ``(ts, event_id)`` order.  The
floored walk has a closed form: with ``S_k`` the unfloored running sum, the
final quantity is ``S_n - min(0, min_k S_k)``.  That needs ordered prefix sums,
which we compute in two levels so that a hot line does not land in one task:
prefix sums inside hourly chunks of the line's events, then a running total
over the (few) chunk summaries of the line.

Scoring heuristics work on a table of carts at once:

* spend segment from fixed total thresholds, adjusted by product count and
  unit price;
* likely age group from per-category weights of the cart's distinct products;
* meal intent from keywords found in the cart's item names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import round_half_up
from cartwise.functions.ranking import bounded_broadcast

AGE_GROUPS = ("18-25", "25-35", "35-45", "45-60")
DEFAULT_AGE_WEIGHT = 0.5
MIXED_SHOPPING = "Mixed Shopping"


def cart_state(events: DataFrame) -> DataFrame:
    """Current quantity of every cart line with a positive quantity.

    Events delivered twice are exact copies (same ``event_id``, same values), so
    they collapse with a whole-row ``distinct`` (a hash aggregate, no sort).
    """
    action = F.lower(F.trim("action"))
    delta = F.when(action == "add", 1).when(action == "remove", -1)
    ev = (
        events.filter(F.col("product_id").isNotNull())
        .distinct()
        .select("cart_id", "product_id", "ts", "event_id", delta.alias("delta"))
        .filter(F.col("delta").isNotNull())
        .withColumn("_chunk", F.date_trunc("hour", "ts"))
    )
    line = ["cart_id", "product_id"]
    in_chunk = Window.partitionBy(*line, "_chunk").orderBy("ts", "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    chunks = (
        ev.withColumn("_run", F.sum("delta").over(in_chunk))
        .groupBy(*line, "_chunk")
        .agg(F.sum("delta").alias("_total"), F.min("_run").alias("_low"))
    )
    before = Window.partitionBy(*line).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    lows = chunks.withColumn("_low", F.coalesce(F.sum("_total").over(before), F.lit(0)) + F.col("_low"))
    final = lows.groupBy(*line).agg(
        (F.sum("_total") - F.least(F.lit(0), F.min("_low"))).cast("long").alias("quantity")
    )
    return final.filter(F.col("quantity") > 0)


def cart_metrics(cart_lines: DataFrame) -> DataFrame:
    """Per cart with a positive line: distinct products, lines, total and mean prices."""
    lines = cart_lines.filter(F.col("quantity") > 0)
    return lines.groupBy("cart_id").agg(
        F.countDistinct("product_id").alias("distinct_products"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("total"),
        F.sum("quantity").alias("_units"),
        F.avg(F.col("price").cast("double")).alias("avg_line_price"),
    ).select(
        "cart_id", "distinct_products", "line_count", "total",
        F.try_divide(F.col("total").cast("double"), F.col("_units").cast("double")).alias("avg_unit_price"),
        "avg_line_price",
    )


SEGMENT_DESCRIPTIONS = {
    "Budget": "Budget shopper: small baskets focused on essentials and value",
    "Regular": "Regular shopper: balanced baskets with everyday spending",
    "Premium": "Premium shopper: large, high-value baskets",
}


def cart_segment(metrics: DataFrame) -> DataFrame:
    """Heuristic spend segment, score and confidence of each cart of ``cart_metrics``."""
    total, n, u = F.col("total"), F.col("distinct_products"), F.col("avg_unit_price")
    base_id = F.when(total < 300, 0).when(total < 800, 1).otherwise(2)
    base_score = F.when(total < 300, 85).when(total < 800, 80).otherwise(90)
    score = base_score + F.when(n > 8, 5).when(n < 3, -5).otherwise(0)
    seg_id = (
        F.when((base_id == 0) & (u > 150), 1).when((base_id == 2) & (u < 50), 1).otherwise(base_id)
    )
    names = F.create_map(F.lit(0), F.lit("Budget"), F.lit(1), F.lit("Regular"), F.lit(2), F.lit("Premium"))
    desc = F.create_map(*[x for k, v in SEGMENT_DESCRIPTIONS.items() for x in (F.lit(k), F.lit(v))])
    out = metrics.select("cart_id", seg_id.cast("int").alias("segment_id"), score.cast("int").alias("score"))
    return out.select(
        "cart_id", "segment_id", names[F.col("segment_id")].alias("segment"), "score",
        F.least(F.lit(75.0) + F.col("score") / 4.0, F.lit(99.0)).alias("confidence"),
        desc[names[F.col("segment_id")]].alias("description"),
    )


def cart_age_group(carts: DataFrame, cart_products: DataFrame, weights: DataFrame) -> DataFrame:
    """Age-group percentages per cart from category weights of its distinct products.

    ``carts`` lists the cart ids to score; ``cart_products`` has ``cart_id,
    product_id, category`` (distinct resolved products).  A missing weight or a
    null category weighs 0.5; a cart without products gets 25 per group.
    """
    groups = F.explode(F.array(*[F.lit(g) for g in AGE_GROUPS])).alias("age_group")
    w = bounded_broadcast(weights.select("age_group", "category", F.col("weight").cast("decimal(10,1)").alias("w")))
    per_product = cart_products.select("cart_id", "product_id", "category", groups)
    weighted = per_product.join(w, ["age_group", "category"], "left").withColumn(
        "w", F.coalesce("w", F.lit(DEFAULT_AGE_WEIGHT).cast("decimal(10,1)")))
    sums = weighted.groupBy("cart_id", "age_group").agg(F.sum("w").alias("s"))
    grid = carts.select("cart_id").distinct().select("cart_id", groups)
    joined = grid.join(sums, ["cart_id", "age_group"], "left")
    cart_w = Window.partitionBy("cart_id")
    total = F.sum("s").over(cart_w)
    pct = F.when(total.isNull() | (total == 0), F.lit(25.0)).otherwise(
        F.round(F.col("s") * 100 / total, 1).cast("double"))
    scored = joined.withColumn("percent", pct)
    top = Window.partitionBy("cart_id").orderBy(F.col("percent").desc(), F.col("age_group").asc())
    return scored.select(
        "cart_id", "age_group", "percent", (F.row_number().over(top) == 1).alias("is_top"),
    )


def cart_intent(carts: DataFrame, cart_names: DataFrame, patterns: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` meal intents per cart from keywords found in its lower-cased item names.

    The pattern table is exploded to (intent, keyword) pairs and broadcast; each
    distinct cart name is matched with ``contains``.  A cart without a match gets
    one row ``Mixed Shopping`` at 100.
    """
    kw = patterns.select("priority", "intent", F.explode(F.array_distinct("keywords")).alias("keyword"))
    sizes = kw.groupBy("priority", "intent").agg(F.count(F.lit(1)).alias("n_keywords"))
    names = cart_names.select("cart_id", F.lower("name").alias("name")).filter(F.col("name").isNotNull()).distinct()
    hits = names.join(bounded_broadcast(kw), F.col("name").contains(F.col("keyword"))).select(
        "cart_id", "priority", "intent", "keyword").distinct()
    found = hits.groupBy("cart_id", "priority", "intent").agg(F.count(F.lit(1)).alias("found"))
    scored = found.join(bounded_broadcast(sizes), ["priority", "intent"]).withColumn(
        "pct", F.col("found") * 100.0 / F.col("n_keywords"))
    w = Window.partitionBy("cart_id").orderBy(F.col("pct").desc(), F.col("priority").asc())
    top = scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "cart_id", "rank", "intent", round_half_up("pct", 0).cast("int").alias("intent_pct"))
    none = carts.select("cart_id").distinct().join(top.select("cart_id").distinct(), "cart_id", "left_anti").select(
        "cart_id", F.lit(1).alias("rank"), F.lit(MIXED_SHOPPING).alias("intent"), F.lit(100).alias("intent_pct"))
    return top.unionByName(none)


def cart_age_reason(carts: DataFrame, cart_products: DataFrame, weights: DataFrame) -> DataFrame:
    """Each cart's likely age group, with the number of products it rests on and their two commonest categories.

    Equally common categories stand in the order of their smallest product id in the
    cart.  A cart without known products has none, and an empty list.
    """
    category = F.when(F.col("category").isNotNull(), F.struct(
        (-F.count(F.lit(1))).alias("n"), F.min("product_id").alias("first"), "category"))
    per_category = cart_products.groupBy("cart_id", "category").agg(
        F.count(F.lit(1)).alias("_n"), category.alias("_category"))
    reasons = per_category.groupBy("cart_id").agg(
        F.sum("_n").alias("n_products"),
        F.slice(F.array_sort(F.collect_list("_category")), 1, 2)["category"].alias("main_categories"))
    top = cart_age_group(carts, cart_products, weights).filter("is_top")
    return top.join(reasons, "cart_id", "left").select(
        "cart_id", "age_group", F.col("percent").alias("age_pct"),
        F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
        F.coalesce("main_categories", F.array().cast("array<string>")).alias("main_categories"))
