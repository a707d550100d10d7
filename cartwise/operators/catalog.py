"""Catalog projections, searches and cart lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import bounded_broadcast, global_rank
from cartwise.functions.text import normalize_name


def list_products(products: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` products with the smallest id, with name, category, price and icon."""
    return products.select("product_id", "name", "category", "price", "img").orderBy("product_id").limit(limit)


def products_by_popularity(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Every product with its purchase-line count from the facts, ranked.

    The stored ``total_purchases`` counter is stale; it is replaced by a count of
    fact rows per product (partial aggregation before the shuffle).  The rank is
    a distributed global rank, so a large catalog is not sorted in one task.
    """
    counts = facts.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = products.join(counts, "product_id", "left").withColumn(
        "total_purchases", F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    )
    ranked = global_rank(joined, [F.col("total_purchases").desc(), F.col("product_id").asc()], "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "product_id", "name", "category", "price", "total_purchases",
    )


def distinct_categories(products: DataFrame) -> DataFrame:
    """Distinct non-null stored categories, compared exactly, sorted."""
    return products.select("category").filter(F.col("category").isNotNull()).distinct().orderBy("category")


def search_products(products: DataFrame, q: str) -> DataFrame:
    """Products whose lower-cased name contains lower-cased ``q``; an empty ``q`` matches all."""
    cols = ["product_id", "name", "category", "price", "img"]
    if q == "":
        return products.select(*cols)
    return products.filter(F.lower("name").contains(q.lower())).select(*cols)


def resolve_cart_items(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog rows of each cart's distinct known product ids.

    The cart line's own item text and price are ignored; unknown and null ids vanish.
    """
    ids = cart_lines.filter(F.col("product_id").isNotNull()).select("cart_id", "product_id").distinct()
    return ids.join(products.select("product_id", "name", "category", "price", "img"), "product_id").select(
        "cart_id", "product_id", "name", "category", "price", "img"
    )


def co_purchase_lookup(cart_lines: DataFrame, edges: DataFrame, products: DataFrame) -> DataFrame:
    """Stored co-purchase edges from a cart's products to products outside the cart.

    Every stored edge row is kept (no dedupe, no limit); both ends must exist in
    the catalog.  A cart's rows stand together, by match percentage descending.
    """
    cart = cart_lines.filter(F.col("product_id").isNotNull()).select("cart_id", "product_id").distinct()
    src = products.select("product_id", F.col("name").alias("source_name"))
    dst = products.select(
        F.col("product_id").alias("recommended_product_id"), "name", "price", "category", "img"
    )
    in_cart = cart.select("cart_id", F.col("product_id").alias("recommended_product_id"))
    hits = (
        cart.join(edges, "product_id")
        .join(in_cart, ["cart_id", "recommended_product_id"], "left_anti")
        .join(src, "product_id")
        .join(dst, "recommended_product_id")
    )
    return hits.select(
        "cart_id", "product_id", "source_name", "recommended_product_id", "name", "price", "category", "img",
        "match_percentage", "users_bought",
    ).repartition("cart_id").sortWithinPartitions("cart_id", F.col("match_percentage").desc())


def categorize(names: DataFrame, keywords: DataFrame, name_col: str = "name") -> DataFrame:
    """Category of the highest-priority keyword contained in the lower-cased name, else ``other``.

    The keyword table is a lookup joined with a ``contains`` condition, as a
    broadcast side when its row count is within the lookup bound; ``min_by``
    over priority picks the first match.
    """
    kw = bounded_broadcast(keywords.select("priority", "keyword", F.col("category").alias("_kw_category")))
    keyed = names.withColumn("_lname", F.lower(F.col(name_col)))
    matched = keyed.join(kw, F.col("_lname").contains(F.col("keyword")), "left")
    key_cols = [c for c in names.columns]
    first = matched.groupBy(*key_cols).agg(F.min_by("_kw_category", "priority").alias("_cat"))
    return first.withColumn("category", F.coalesce(F.col("_cat"), F.lit("other"))).drop("_cat")


def latest_prices(price_list: DataFrame) -> DataFrame:
    """Current price per normalized item name: latest ``effective_from``, ties to the highest price."""
    rows = price_list.filter(F.col("price").isNotNull()).select(
        normalize_name("item").alias("name"), "price", "effective_from"
    ).filter(F.col("name").isNotNull())
    return rows.groupBy("name").agg(
        F.max_by("price", F.struct("effective_from", "price")).alias("price")
    )


def co_purchase_edges(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Stored co-purchase edges from mined rules: one per rule whose two items are catalog products.

    ``match_percentage`` is the rule confidence in whole percent (rounded down)
    and ``users_bought`` the number of baskets holding both items.  The catalog
    is joined by name on both sides.
    """
    ids = products.select(F.col("name").alias("_name"), F.col("product_id").alias("_id"))
    src = ids.select(F.col("_name").alias("antecedent"), F.col("_id").alias("product_id"))
    dst = ids.select(F.col("_name").alias("consequent"), F.col("_id").alias("recommended_product_id"))
    return rules.join(src, "antecedent").join(dst, "consequent").select(
        "product_id", "recommended_product_id",
        F.floor(F.col("confidence") * 100).cast("int").alias("match_percentage"),
        F.col("users_bought").cast("long").alias("users_bought"),
    )
