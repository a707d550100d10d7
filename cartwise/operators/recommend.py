"""Rule-based recommendations for whole tables of carts.

A *set* is any keyed group of item names: a cart (``cart_id``), a cart plus one
extra item (``cart_id, parent``), a tree node.  For each set the candidates are
the rules whose antecedent is in the set and whose consequent is not; the best
rule per consequent wins (highest confidence, then smallest antecedent; scores
are not summed), and candidates are ranked by confidence, then consequent.

Plan shape: sets are grouped once by their key (one shuffle), rules are joined
by antecedent as a broadcast side, and every later step (best rule per
consequent, rank per set) reuses the key partitioning, so no further shuffle of
cart data happens.  Only the first ``top_n + m - 1`` rules of each antecedent
can reach the top ``top_n`` of a set of ``m`` items (at most ``m - 1`` of them
point back into the set), so the rule fan-out is cut there without changing
the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import round_half_up
from cartwise.functions.ranking import bounded_broadcast

# Rules are broadcast to the cart side up to this many rows; a larger table is shuffled instead.
RULE_ROWS = 500_000


def ranked_rules(rules: DataFrame) -> DataFrame:
    """Rules with their position among the rules of the same antecedent."""
    w = Window.partitionBy("antecedent").orderBy(F.col("confidence").desc(), F.col("consequent").asc())
    return rules.withColumn("_rule_rank", F.row_number().over(w))


def recommend_sets(set_items: DataFrame, rules: DataFrame, keys: list[str], top_n: int = 5) -> DataFrame:
    """Top ``top_n`` recommendations per set.

    ``set_items`` has the ``keys`` and an ``item`` column (repeats allowed).
    ``rules`` should come from :func:`ranked_rules`.

    Returns ``keys, rank, item, reason_item, confidence, support, lift, users_bought``.
    """
    sets = set_items.groupBy(*keys).agg(F.collect_set("item").alias("_set"))
    members = sets.select(*keys, "_set", F.explode("_set").alias("antecedent"))
    cands = (
        members.join(bounded_broadcast(rules, RULE_ROWS), "antecedent")
        .filter(F.col("_rule_rank") <= F.lit(top_n) + F.size("_set") - 1)
        .filter(~F.array_contains("_set", F.col("consequent")))
    )
    best = cands.groupBy(*keys, "consequent").agg(
        F.min_by(
            F.struct("antecedent", "confidence", "support", "lift", "users_bought"),
            F.struct((-F.col("confidence")).alias("c"), F.col("antecedent").alias("a")),
        ).alias("r")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("r.confidence").desc(), F.col("consequent").asc())
    return (
        best.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top_n)
        .select(
            *keys, "rank",
            F.col("consequent").alias("item"),
            F.col("r.antecedent").alias("reason_item"),
            F.col("r.confidence").alias("confidence"),
            F.col("r.support").alias("support"),
            F.col("r.lift").alias("lift"),
            F.col("r.users_bought").alias("users_bought"),
        )
    )


def strength(lift_col: str = "lift"):
    """``Strong`` above lift 1.5, else ``Moderate``."""
    return F.when(F.col(lift_col) > 1.5, "Strong").otherwise("Moderate")


def recommend(cart_items: DataFrame, rules: DataFrame, top_n: int = 5) -> DataFrame:
    """Per cart, the top ``top_n`` recommended items with reason, confidence in percent and strength.

    ``cart_items`` has ``cart_id`` and ``item`` (resolved product names).
    """
    recs = recommend_sets(cart_items.select("cart_id", "item"), ranked_rules(rules), ["cart_id"], top_n)
    return recs.select(
        "cart_id", "rank", "item", "reason_item",
        (F.col("confidence") * 100).alias("confidence_pct"),
        "support", "lift", "users_bought", strength().alias("strength"),
    )


def also_bought(rules: DataFrame, k: int = 4) -> DataFrame:
    """For every antecedent, its ``k`` best consequents as a whole-catalog table."""
    w = Window.partitionBy("antecedent").orderBy(F.col("confidence").desc(), F.col("consequent").asc())
    return (
        rules.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(
            "antecedent", "rank", "consequent",
            (F.col("confidence") * 100).alias("confidence_pct"),
            "lift", "users_bought",
        )
    )


def recommendation_tiers(recs: DataFrame) -> DataFrame:
    """Split ranked recommendations (``recommend`` output) into confidence tiers with caps.

    high: ``confidence_pct >= 60`` (first 5); medium: ``>= 30`` (first 4); low: rest (first 3).
    ``tier_count`` counts the rows kept in the tier after the caps.
    """
    tier = F.when(F.col("confidence_pct") >= 60, "high").when(F.col("confidence_pct") >= 30, "medium").otherwise("low")
    cap = F.when(F.col("tier") == "high", 5).when(F.col("tier") == "medium", 4).otherwise(3)
    w = Window.partitionBy("cart_id", "tier").orderBy("rank")
    kept = (
        recs.withColumn("tier", tier)
        .withColumn("tier_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("tier_rank") <= cap)
    )
    wc = Window.partitionBy("cart_id", "tier")
    return kept.select(
        "cart_id", "tier", "tier_rank", "item", "reason_item", "confidence_pct", "lift",
        F.count(F.lit(1)).over(wc).alias("tier_count"),
    )


def recommendation_summary(cart_items: DataFrame, recs: DataFrame, rules: DataFrame) -> DataFrame:
    """Per cart with at least one resolved item: summary of its ranked recommendations.

    ``recs`` is ``recommend`` output (top 20).  ``rules_triggered`` counts rules whose
    antecedent equals a cart item exactly.
    """
    carts = cart_items.select("cart_id", "item").distinct()
    per_antecedent = rules.groupBy(F.col("antecedent").alias("item")).agg(F.count(F.lit(1)).alias("_n_rules"))
    triggered = carts.join(per_antecedent, "item", "left").groupBy("cart_id").agg(
        F.coalesce(F.sum("_n_rules"), F.lit(0)).cast("long").alias("rules_triggered")
    )
    top5 = F.col("rank") <= 5
    stats = recs.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("n_recommendations"),
        F.avg("confidence_pct").alias("avg_confidence_pct"),
        F.avg("lift").alias("avg_lift"),
        F.transform(
            F.array_sort(F.collect_list(F.when(top5, F.struct("rank", "item")))), lambda s: s["item"]
        ).alias("top_picks"),
        F.sum(F.when(top5, F.col("users_bought"))).alias("top_users_bought"),
    )
    return triggered.join(stats, "cart_id", "left").select(
        "cart_id",
        F.coalesce("n_recommendations", F.lit(0)).cast("long").alias("n_recommendations"),
        F.coalesce("avg_confidence_pct", F.lit(0.0)).alias("avg_confidence_pct"),
        F.coalesce("avg_lift", F.lit(0.0)).alias("avg_lift"),
        F.coalesce("top_picks", F.array().cast("array<string>")).alias("top_picks"),
        F.coalesce("top_users_bought", F.lit(0)).cast("long").alias("top_users_bought"),
        "rules_triggered",
    )


def recommendation_graph(cart_items: DataFrame, rules: DataFrame, top_n: int = 5, child_n: int = 3) -> DataFrame:
    """Two levels per cart: its top ``top_n``; then, for each of those items ``p``,
    the top ``child_n`` for the cart plus ``p`` (an item may recur across branches)."""
    ranked = ranked_rules(rules)
    items = cart_items.select("cart_id", "item")
    level1 = recommend_sets(items, ranked, ["cart_id"], top_n)
    parents = level1.select("cart_id", F.col("item").alias("parent"))
    extended = (
        parents.join(items, "cart_id")
        .select("cart_id", "parent", "item")
        .unionByName(parents.select("cart_id", "parent", F.col("parent").alias("item")))
    )
    level2 = recommend_sets(extended, ranked, ["cart_id", "parent"], child_n)

    def graph_rows(df: DataFrame, level: int, parent) -> DataFrame:
        return df.select(
            "cart_id", F.lit(level).alias("level"), parent.alias("parent"), "rank", "item",
            (F.col("confidence") * 100).alias("confidence_pct"), "lift", "users_bought",
        )

    return graph_rows(level1, 1, F.lit(None).cast("string")).unionByName(graph_rows(level2, 2, F.col("parent")))


def association_tree(cart_items: DataFrame, rules: DataFrame, max_depth: int = 5,
                     fan_in: int = 10, fan_out: int = 3) -> DataFrame:
    """Depth-bounded association tree per cart, as flat node rows.

    The root expands the whole cart; a deeper node expands only its own item.  At
    each node the first ``fan_in`` candidates are taken, items in the cart or on
    the node's path are dropped, and the first ``fan_out`` remain.  Because a
    deeper node's candidate list depends only on its item, each item's first
    ``fan_in`` rules are prepared once as an array.

    Every depth passes all nodes on and adds the children of the deepest ones, so the
    tree grows in one pass over the carts: no level is computed twice, written or
    shuffled.  A node has its cart's items at hand only until its children are made.
    """
    ranked = ranked_rules(rules)
    items = cart_items.select("cart_id", "item")
    carts = items.groupBy("cart_id").agg(F.collect_set("item").alias("_cart"))
    lists = bounded_broadcast(
        ranked.filter(F.col("_rule_rank") <= fan_in)
        .groupBy(F.col("antecedent").alias("item"))
        .agg(F.array_sort(F.collect_list(F.struct(
            F.col("_rule_rank").alias("r"), "consequent", "confidence", "lift", "users_bought",
        ))).alias("_next"))
    )

    def node(depth: int, parent: Column, item: Column, path: Column, scores: Callable[[str], Column]) -> Column:
        return F.struct(
            F.lit(depth).alias("depth"), parent.alias("parent"), item.alias("item"), path.alias("path"),
            *[scores(name).alias(name) for name in ("confidence", "lift", "users_bought")])

    def children(depth: int) -> Column:
        fresh = F.filter("_next", lambda x: ~F.array_contains("_cart", x["consequent"]) & ~F.array_contains("node.path", x["consequent"]))
        return F.transform(F.slice(fresh, 1, fan_out), lambda x: node(
            depth, F.col("node.item"), x["consequent"], F.concat("node.path", F.array(x["consequent"])), x.__getitem__))

    nodes = recommend_sets(items, ranked, ["cart_id"], fan_out).join(carts, "cart_id").select(
        "cart_id", "_cart", node(1, F.lit(None).cast("string"), F.col("item"), F.array("item"), F.col).alias("node"))
    for depth in range(2, max_depth + 1):
        nodes = (
            nodes.withColumn("item", F.col("node.item")).join(lists, "item", "left")
            .select("cart_id", "_cart", F.explode(F.concat(
                F.array("node"), F.coalesce(F.when(F.col("node.depth") == depth - 1, children(depth)), F.array()))).alias("node"))
            .withColumn("_cart", F.when(F.col("node.depth") == depth, F.col("_cart")))
        )
    return nodes.select("cart_id", "node.*").select(
        "cart_id", "depth", "parent", "item", "path",
        round_half_up(F.col("confidence") * 100, 1).alias("confidence_pct"),
        round_half_up("lift", 2).alias("lift"),
        "users_bought",
    )


def compare_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changes for each cart between two sets of its recommendations.

    One row per cart and item found in either: ``entered``, ``left``, ``moved`` to another rank, or ``same``.
    """
    def named(recs: DataFrame, version: str) -> DataFrame:
        return recs.select("cart_id", "item", F.col("rank").alias(f"{version}_rank"),
                           F.col("confidence_pct").alias(f"{version}_confidence_pct"))

    change = (F.when(F.col("old_rank").isNull(), "entered").when(F.col("new_rank").isNull(), "left")
              .when(F.col("old_rank") != F.col("new_rank"), "moved").otherwise("same"))
    return named(old, "old").join(named(new, "new"), ["cart_id", "item"], "full").select(
        "cart_id", "item", "old_rank", "new_rank", "old_confidence_pct", "new_confidence_pct", change.alias("change"))
