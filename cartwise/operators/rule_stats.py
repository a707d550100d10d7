"""Rule analytics as tables: histograms, bands, summary, sweeps, networks, flow and holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import equal_width_histogram
from cartwise.functions.ranking import bounded_broadcast
from cartwise.operators.mining import rule_order
from cartwise.operators.recommend import RULE_ROWS

# Confidence banding schemes of the reports: lower cuts, each band closed below.
CONFIDENCE_SCHEMES = {
    "conf3": (0.4, 0.7),
    "conf6": (0.4, 0.5, 0.6, 0.7, 0.8),
    "conf4": (0.4, 0.6, 0.8),
}
RATINGS = ((80, "excellent"), (70, "very good"), (60, "good"), (50, "fair"))


def top_k_rules(rules: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rules in rule order with their 1-based ``rule_rank``."""
    top = rules.orderBy(*rule_order()).limit(k)
    return top.withColumn("rule_rank", F.row_number().over(Window.orderBy(*rule_order())))


def rule_histograms(rules: DataFrame, top: int = 100, bins: int = 30) -> DataFrame:
    """30-bin histograms with means: confidence and lift of the top rules, lift of all rules."""
    head = top_k_rules(rules, top)
    series = (
        head.select(F.lit("top_confidence").alias("series"), F.col("confidence").alias("v"))
        .unionByName(head.select(F.lit("top_lift").alias("series"), F.col("lift").alias("v")))
        .unionByName(rules.select(F.lit("all_lift").alias("series"), F.col("lift").alias("v")))
    )
    return equal_width_histogram(series, "v", bins, ("series",))


def _band(cuts: tuple[float, ...]):
    expr = F.lit("0.0")
    for cut in cuts:
        expr = F.when(F.col("confidence") >= F.lit(cut), F.lit(f"{cut:.1f}")).otherwise(expr)
    return expr


def rule_bands(rules: DataFrame) -> DataFrame:
    """Rule count and share per (scheme, band) for the confidence schemes and the lift scheme."""
    lift_band = (F.when(F.col("lift") > 1.5, "strong")
                 .when((F.col("lift") >= 1.0) & (F.col("lift") <= 1.5), "moderate").otherwise("weak"))
    tagged = rules.select(F.explode(F.array(
        *[F.struct(F.lit(name).alias("scheme"), _band(cuts).alias("band")) for name, cuts in CONFIDENCE_SCHEMES.items()],
        F.struct(F.lit("lift").alias("scheme"), lift_band.alias("band")),
    )).alias("b")).select("b.scheme", "b.band")
    total = rules.agg(F.count(F.lit(1)).alias("_all"))
    return tagged.groupBy("scheme", "band").agg(F.count(F.lit(1)).alias("rules")).crossJoin(
        F.broadcast(total)).select("scheme", "band", "rules", (F.col("rules") / F.col("_all")).alias("share"))


def rule_summary(rules: DataFrame) -> DataFrame:
    """Rule count, means, strong-rule count and share, and a rating of mean confidence."""
    strong = (F.col("confidence") >= 0.6) & (F.col("lift") > 1.2)
    agg = rules.agg(
        F.count(F.lit(1)).alias("rules"),
        F.avg("confidence").alias("avg_confidence"),
        F.avg("support").alias("avg_support"),
        F.avg("lift").alias("avg_lift"),
        F.count_if(strong).alias("strong_rules"),
    )
    pct = F.col("avg_confidence") * 100
    rating = F.lit("needs improvement")
    for cut, name in reversed(RATINGS):
        rating = F.when(pct >= cut, F.lit(name)).otherwise(rating)
    return agg.select(
        "rules", "avg_confidence", "avg_support", "avg_lift", "strong_rules",
        F.try_divide(F.col("strong_rules").cast("double"), F.col("rules").cast("double")).alias("strong_share"),
        F.when(F.col("avg_confidence").isNotNull(), rating).alias("rating"),
    )


def rule_threshold_sweep(rules: DataFrame) -> DataFrame:
    """Share of rules with confidence >= t for t = 0.10, 0.15, ..., 0.95 (one pass)."""
    thresholds = [i / 20 for i in range(2, 20)]
    agg = rules.agg(F.count(F.lit(1)).alias("_all"),
                    *[F.count_if(F.col("confidence") >= F.lit(t)).alias(f"t{i}") for i, t in enumerate(thresholds)])
    rows = agg.select("_all", F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"t{i}").alias("rules_kept")) for i, t in enumerate(thresholds)
    ])).alias("r"))
    return rows.select(
        F.col("r.threshold").alias("threshold"), F.col("r.rules_kept").cast("long").alias("rules_kept"),
        F.try_divide(F.col("r.rules_kept").cast("double"), F.col("_all").cast("double")).alias("rule_share"),
    )


def item_importance(rules: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the largest summed confidence over rules on either side."""
    sides = rules.select(F.explode(F.array("antecedent", "consequent")).alias("item"), "confidence")
    sums = sides.groupBy("item").agg(F.sum("confidence").alias("importance"))
    order = [F.col("importance").desc(), F.col("item").asc()]
    return sums.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "item", "importance")


def rule_network(rules: DataFrame, top: int = 50) -> DataFrame:
    """Undirected edges of the top rules, classed by lift, with node degrees.

    When both directions of a pair are among the top rules, the edge keeps the
    values of the later (lower-ranked) rule.
    """
    head = top_k_rules(rules, top)
    a, b = F.least("antecedent", "consequent"), F.greatest("antecedent", "consequent")
    edges = head.groupBy(a.alias("node_a"), b.alias("node_b")).agg(
        F.max_by(F.struct("confidence", "lift"), "rule_rank").alias("r"))
    ends = edges.select(F.explode(F.array("node_a", "node_b")).alias("node"))
    degree = ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    cls = F.when(F.col("r.lift") > 1.5, "strong").when(F.col("r.lift") > 1.2, "medium").otherwise("weak")
    return (
        edges.join(degree.select(F.col("node").alias("node_a"), F.col("degree").alias("degree_a")), "node_a")
        .join(degree.select(F.col("node").alias("node_b"), F.col("degree").alias("degree_b")), "node_b")
        .select("node_a", "node_b", F.col("r.confidence").alias("confidence"), F.col("r.lift").alias("lift"),
                cls.alias("edge_class"), "degree_a", "degree_b")
    )


def recommendation_flow(rules: DataFrame, seeds: int = 3, top: int = 20, k: int = 6) -> DataFrame:
    """Edges among the global top rules that start at the antecedents with the most rules.

    Seeds: the antecedents with the most rules, ties to the one whose best rule
    comes first in rule order (higher confidence, then smaller antecedent).
    """
    per_ante = rules.groupBy("antecedent").agg(F.count(F.lit(1)).alias("n"), F.max("confidence").alias("best"))
    seed_order = [F.col("n").desc(), F.col("best").desc(), F.col("antecedent").asc()]
    chosen = per_ante.orderBy(*seed_order).limit(seeds).select(
        "antecedent", F.row_number().over(Window.orderBy(*seed_order)).alias("seed_rank"))
    head = top_k_rules(rules, top)
    flow = head.join(F.broadcast(chosen), "antecedent")
    order = [F.col("seed_rank").asc(), F.col("rule_rank").asc()]
    return flow.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "antecedent", "consequent", "confidence", "lift")


def holdout_confusion(test_baskets: DataFrame, rules: DataFrame, catalog_size: DataFrame) -> DataFrame:
    """Confusion counts per confidence threshold for hide-one-item evaluation.

    ``test_baskets`` has ``customer_id, time_id, items`` (two or more items).  The
    hidden item of a basket is the one with the smallest md5 of
    ``customer_id|time_id|item``; every catalog name outside the remaining basket
    is a candidate, predicted at ``t`` when its best rule from a remaining item
    has confidence >= ``t``; only the hidden item is positive.

    Only candidates reached by some rule are materialized: the negatives that no
    rule reaches are counted from the catalog size, so the work is bounded by
    the rule fan-out, not by baskets x catalog.
    """
    def key(x):
        return F.md5(F.concat_ws("|", F.col("customer_id").cast("string"), F.col("time_id").cast("string"), x))

    hidden = F.array_min(F.transform("items", lambda x: F.struct(key(x).alias("h"), x.alias("item"))))["item"]
    prepared = test_baskets.select("customer_id", "time_id", hidden.alias("hidden"), "items").withColumn(
        "remaining", F.array_remove("items", F.col("hidden")))
    antecedents = prepared.select("customer_id", "time_id", "hidden", "remaining",
                                  F.explode("remaining").alias("antecedent"))
    cands = (
        antecedents.join(bounded_broadcast(rules.select("antecedent", "consequent", "confidence"), RULE_ROWS),
                         "antecedent")
        .filter(~F.array_contains("remaining", F.col("consequent")))
        .groupBy("customer_id", "time_id", "consequent")
        .agg(F.max("confidence").alias("c"), F.first(F.col("consequent") == F.col("hidden")).alias("pos"))
    )
    thresholds = [i / 20 for i in range(1, 20)]
    pred = cands.agg(*[x for i, t in enumerate(thresholds) for x in (
        F.count_if(F.col("c") >= F.lit(t)).alias(f"p{i}"),
        F.count_if((F.col("c") >= F.lit(t)) & F.col("pos")).alias(f"tp{i}"))])
    base = prepared.crossJoin(F.broadcast(catalog_size)).agg(
        F.count(F.lit(1)).alias("_baskets"),
        F.sum(F.col("_catalog") - F.size("remaining")).alias("_cands"))
    rows = pred.crossJoin(base).select("_baskets", "_cands", F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"p{i}").alias("p"), F.col(f"tp{i}").alias("tp"))
        for i, t in enumerate(thresholds)])).alias("r"))
    tp, p = F.col("r.tp").cast("long"), F.col("r.p").cast("long")
    fp = p - tp
    fn = F.col("_baskets") - tp
    tn = F.col("_cands") - tp - fp - fn
    out = rows.select(F.col("r.threshold").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
                      fn.cast("long").alias("fn"), tn.cast("long").alias("tn"))

    def share(num: str, other: str):
        return F.try_divide(F.col(num).cast("double"), (F.col(num) + F.col(other)).cast("double"))

    return out.select(
        "threshold", "tp", "fp", "fn", "tn",
        share("tp", "fp").alias("precision"), share("tp", "fn").alias("recall"), share("fp", "tn").alias("fpr"),
    )
