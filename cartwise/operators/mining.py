"""Basket construction and pair association-rule mining.

Counting works on item *sets*: a basket counts an item or a pair once however
many lines it has.  Definitions, with ``N`` the number of baskets (one-item
baskets included) and ``n(x)`` the number of baskets containing ``x``:

* frequent items: ``n(x) >= min_support * N``;
* pairs: every co-occurring pair of frequent items, counted in ``n(a, b)``;
  the support threshold applies to single items only;
* rules, in both directions: ``support = n(a,b)/N``, ``confidence = n(a,b)/n(a)``,
  ``lift = confidence / (n(b)/N)``, ``users_bought = n(a,b)``; kept when
  ``confidence >= min_confidence``.

Plan shape: one shuffle groups lines into baskets (map-side ``collect_set``
shrinks hot baskets before the shuffle).  Item counts and pair counts are small
aggregates over those sets.  Infrequent items are removed from each set *before*
pairs are expanded, so the quadratic expansion only sees frequent items, whose
number is bounded by ``mean set size / min_support``.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import ratio
from cartwise.functions.ranking import bounded_broadcast

# Frequent items are broadcast up to this many rows (their number is at most
# mean basket-set size / min_support); beyond it the joins shuffle.
FREQUENT_ROWS = 100_000



def rule_order() -> list:
    """Rule order: confidence descending, then antecedent, then consequent."""
    return [F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]


def visit_baskets(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Product names per (customer, day) visit: sorted set, its size and the line count.

    Facts without a customer, and facts whose product is missing from the catalog,
    do not form baskets.
    """
    lines = visit_lines(facts, products)
    return lines.groupBy("customer_id", "time_id").agg(
        F.array_sort(F.collect_set("item")).alias("items"),
        F.count(F.lit(1)).alias("n_lines"),
    ).select("customer_id", "time_id", "items", F.size("items").alias("n_items"), "n_lines")


def visit_lines(facts: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id, time_id, item`` per fact line that can join a visit basket."""
    return (
        facts.filter(F.col("customer_id").isNotNull())
        .select("customer_id", "time_id", "product_id")
        .join(products.select("product_id", F.col("name").alias("item")), "product_id", "inner")
        .select("customer_id", "time_id", "item")
    )


def customer_baskets(lines: DataFrame) -> DataFrame:
    """Items per member over all dates: sorted distinct items, their number and the line count."""
    return lines.groupBy("member_id").agg(
        F.array_sort(F.collect_set("item")).alias("items"),
        F.count(F.lit(1)).alias("n_lines"),
    ).select("member_id", "items", F.size("items").alias("n_items"), "n_lines")


def basket_sets(lines: DataFrame, basket_cols: list[str], item_col: str = "item") -> DataFrame:
    """One row per basket with its sorted distinct ``items``."""
    return lines.groupBy(*basket_cols).agg(F.array_sort(F.collect_set(item_col)).alias("items"))


def item_supports(sets: DataFrame, min_support: float) -> DataFrame:
    """Frequent items of a basket-set table: ``item, basket_count, support``."""
    total = sets.agg(F.count(F.lit(1)).alias("_N"))
    counts = sets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("basket_count")
    )
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("basket_count") >= F.lit(float(min_support)) * F.col("_N"))
        .select("item", "basket_count", ratio(F.col("basket_count"), F.col("_N")).alias("support"))
    )


def pair_counts_of(sets: DataFrame, frequent: DataFrame) -> DataFrame:
    """``item_a < item_b, pair_count`` over baskets, for frequent items only.

    The frequent-item list is aggregated into one array and broadcast; it holds at most
    the mean basket size divided by the support threshold, however many baskets there are; each set is intersected with it before the pairs
    ``a < b`` are generated with ``posexplode`` and ``slice``.
    """
    allowed = frequent.agg(F.collect_set("item").alias("_allowed"))
    pruned = (
        sets.crossJoin(F.broadcast(allowed))
        .select(F.array_sort(F.array_intersect("items", "_allowed")).alias("items"))
        .filter(F.size("items") >= 2)
    )
    firsts = pruned.select(F.posexplode("items").alias("_i", "item_a"), "items")
    pairs = firsts.select(
        "item_a",
        F.explode(F.slice("items", F.col("_i") + 2, F.size("items") - F.col("_i") - 1)).alias("item_b"),
    )
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_count"))


def rules_from_sets(sets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3,
                    materialize=None) -> DataFrame:
    """Directed pair rules of a basket-set table (see the module docstring).

    Each pair count row yields both rule directions in one pass (no union of two
    copies of the pair plan).  The frequent-item table is joined as a broadcast
    side behind a row-count check; ``materialize`` (for example a checkpoint) is
    applied to it first, so the count and the joins read it once.
    """
    keep = materialize or (lambda df: df)
    frequent = keep(item_supports(sets, min_support))
    pairs = pair_counts_of(sets, frequent)
    total = sets.agg(F.count(F.lit(1)).alias("_N"))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"), "pair_count"),
        F.struct(F.col("item_b").alias("antecedent"), F.col("item_a").alias("consequent"), "pair_count"),
    )).alias("r")).select("r.*")
    counts = bounded_broadcast(frequent.select("item", "basket_count"), FREQUENT_ROWS)
    n_a = counts.select(F.col("item").alias("antecedent"), F.col("basket_count").alias("_na"))
    n_b = counts.select(F.col("item").alias("consequent"), F.col("basket_count").alias("_nb"))
    confidence = ratio(F.col("pair_count"), F.col("_na"))
    return (
        both.join(n_a, "antecedent").join(n_b, "consequent").crossJoin(F.broadcast(total))
        .select(
            "antecedent",
            "consequent",
            F.col("pair_count").cast("long").alias("users_bought"),
            ratio(F.col("pair_count"), F.col("_N")).alias("support"),
            confidence.alias("confidence"),
            (confidence / ratio(F.col("_nb"), F.col("_N"))).alias("lift"),
        )
        .filter(F.col("confidence") >= F.lit(float(min_confidence)))
    )


def mine_rules(lines: DataFrame, basket_cols: list[str], min_support: float = 0.01,
               min_confidence: float = 0.3) -> DataFrame:
    """Rules from ``lines`` (basket key columns plus ``item``)."""
    return rules_from_sets(basket_sets(lines, basket_cols), min_support, min_confidence)


def top_rules(rules: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rules in rule order, ranked, with a lift label.

    Uses a global top-k (``TakeOrderedAndProject``), which keeps only ``k`` rows per
    partition before the final merge.
    """
    top = rules.orderBy(*rule_order()).limit(k)
    label = (
        F.when(F.col("lift") > 1.5, "strong").when(F.col("lift") > 1.0, "moderate").otherwise("negative")
    )
    w = Window.orderBy(*rule_order())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "antecedent", "consequent", "users_bought", "support", "confidence", "lift",
        label.alias("lift_label"),
    )


def itemset_rules(sets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3,
                  materialize=None) -> DataFrame:
    """Rules with one consequent from frequent itemsets of every size.

    FP-growth finds the itemsets ``X`` with ``n(X) >= min_support * N``; it spreads the
    search over tasks by item, and no basket is expanded into its subsets.  Every item
    of ``X`` is then a consequent of the others, whose own count stands in the same
    table.  ``materialize`` (for example a checkpoint) is applied to the itemsets,
    which three joins read.
    """
    keep = materialize or (lambda df: df)
    found = FPGrowth(itemsCol="items", minSupport=min_support).fit(sets.select("items")).freqItemsets
    frequent = keep(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("_n")))
    rules = frequent.filter(F.size("items") >= 2).select("items", "_n", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "_n")
    n_a = frequent.select(F.col("items").alias("antecedent"), F.col("_n").alias("_na"))
    n_b = frequent.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("_n").alias("_nb"))
    total = sets.agg(F.count(F.lit(1)).alias("_baskets"))
    confidence = ratio(F.col("_n"), F.col("_na"))
    return (
        rules.join(n_a, "antecedent").filter(confidence >= F.lit(float(min_confidence))).join(n_b, "consequent")
        .crossJoin(F.broadcast(total))
        .select(
            "antecedent", "consequent", F.col("_n").cast("long").alias("users_bought"),
            ratio(F.col("_n"), F.col("_baskets")).alias("support"), confidence.alias("confidence"),
            (confidence / ratio(F.col("_nb"), F.col("_baskets"))).alias("lift"),
        )
    )
