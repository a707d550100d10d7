"""Customer features, RFM scoring, demographic counts and a Naive Bayes category model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.dates import date_of_time_id
from cartwise.functions.ranking import bounded_broadcast, exact_quantiles, global_rank
from cartwise.operators.etl import latest_profiles

FEATURES = ("unique_products", "avg_transaction", "total_spent", "purchase_frequency")
QUINTILE_EDGES = (0.2, 0.4, 0.6, 0.8)
# RFM segment names by the minimum summed score, from the highest band down.
RFM_SEGMENTS = ((12, "Champions"), (10, "Loyal Customers"), (8, "Potential Loyalists"), (6, "At Risk"))
RFM_DEFAULT_SEGMENT = "Needs Attention"


def customer_lines(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines with a customer and a catalog product."""
    return facts.filter(F.col("customer_id").isNotNull()).join(
        products.select("product_id"), "product_id", "inner")


def customer_features(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per purchasing customer: distinct products, mean line price, total spend, line count."""
    return customer_lines(facts, products).groupBy("customer_id").agg(
        F.countDistinct("product_id").alias("unique_products"),
        F.avg(F.col("total_price").cast("double")).alias("avg_transaction"),
        F.sum("total_price").cast("decimal(28,2)").alias("total_spent"),
        F.count(F.lit(1)).alias("purchase_frequency"),
    )


def feature_scales(features: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row with the mean (``m_``) and population deviation (``s_``) of each feature, over rows without a null feature.

    A column is constant when its minimum equals its maximum, which is exact, whereas a
    merged floating-point deviation of equal values need not be exactly 0.
    """
    return features.dropna(subset=list(cols)).agg(*[x for c in cols for x in (
        F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
        F.when(F.min(c) == F.max(c), F.lit(0.0)).otherwise(F.stddev_pop(F.col(c).cast("double"))).alias(f"s_{c}"))])


def standardize(features: DataFrame, cols: tuple[str, ...] = FEATURES, prefix: str = "z_", scales: DataFrame | None = None) -> DataFrame:
    """Z-scores of rows without a null feature; 0 for a column without deviation.

    Means and deviations are those of ``features`` unless ``scales`` brings saved ones.  They
    are one row that is attached to every point (a one-row broadcast), so no shuffle of the points is needed.
    """
    rows = features.dropna(subset=list(cols))
    z = [F.when(F.col(f"s_{c}") == 0, F.lit(0.0)).otherwise(
        (F.col(c).cast("double") - F.col(f"m_{c}")) / F.col(f"s_{c}")).alias(f"{prefix}{c}") for c in cols]
    scales = feature_scales(features, cols) if scales is None else scales
    return rows.crossJoin(F.broadcast(scales)).select("customer_id", *z)


def rfm_metrics(facts: DataFrame, products: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Per purchasing customer: days since the latest purchase, distinct lines, total spend."""
    ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return customer_lines(facts, products).groupBy("customer_id").agg(
        F.datediff(ref, F.max(date_of_time_id("time_id"))).cast("int").alias("recency_days"),
        F.count("transaction_id").alias("frequency"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
    )


def _edge_score(value: str, edges: str):
    """1 + number of quintile edges strictly below the value, capped at 5."""
    return F.least(F.lit(5), F.lit(1) + F.size(F.filter(F.col(edges), lambda e: e < F.col(value).cast("double"))))


def rfm_segments(metrics: DataFrame) -> DataFrame:
    """Quintile scores and the named RFM segment of every customer.

    R and M use exact quantile edges (linear interpolation) at 0.2 .. 0.8; a
    value scores one plus the number of edges strictly below it (R reversed).  F
    ranks frequency with ties broken by customer id, and maps rank ``r`` of ``n``
    to ``max(1, ceil(5 (r-1)/(n-1)))``.  Ranks and quantile edges both come from
    the distributed global rank, so no step gathers all customers in one task.
    """
    edges = (
        exact_quantiles(metrics, "recency_days", list(QUINTILE_EDGES), ["customer_id"]).select(
            F.col("edges").alias("_r_edges"))
        .crossJoin(exact_quantiles(metrics, "monetary", list(QUINTILE_EDGES), ["customer_id"]).select(
            F.col("edges").alias("_m_edges")))
        .crossJoin(metrics.agg(F.count(F.lit(1)).alias("_n")))
    )
    ranked = global_rank(metrics, [F.col("frequency").asc(), F.col("customer_id").asc()], "_f_rank")
    scored = ranked.crossJoin(F.broadcast(edges))
    f_score = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(5.0) * (F.col("_f_rank") - 1) / (F.col("_n") - 1)).cast("int")))
    out = scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        (F.lit(6) - _edge_score("recency_days", "_r_edges")).cast("int").alias("r_score"),
        f_score.cast("int").alias("f_score"),
        _edge_score("monetary", "_m_edges").cast("int").alias("m_score"),
    ).withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
    seg = F.lit(RFM_DEFAULT_SEGMENT)
    for threshold, name in reversed(RFM_SEGMENTS):
        seg = F.when(F.col("rfm_score") >= threshold, F.lit(name)).otherwise(seg)
    return out.withColumn("segment", seg)


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Customers and percent share per RFM segment present."""
    total = segments.agg(F.count(F.lit(1)).alias("_all"))
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers")).crossJoin(
        F.broadcast(total)).select("segment", "customers", (F.col("customers") * 100.0 / F.col("_all")).alias("share_pct"))


def rfm_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers per pair of RFM segments, before and after; customers not scored before are ``New``.

    ``share_pct`` is their share of all customers who came from the same segment.
    """
    moves = after.select("customer_id", "monetary", F.col("segment").alias("to_segment")).join(
        before.select("customer_id", F.col("segment").alias("from_segment")), "customer_id", "left")
    pairs = moves.groupBy(F.coalesce("from_segment", F.lit("New")).alias("from_segment"), "to_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast("decimal(28,2)").alias("monetary"))
    origin = F.sum("customers").over(Window.partitionBy("from_segment"))
    return pairs.select("from_segment", "to_segment", "customers", (F.col("customers") * 100.0 / origin).alias("share_pct"),
                        "monetary")


def demographic_category_counts(facts: DataFrame, products: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fact lines per (age group, location, customer segment, product category).

    Lines are first counted per (customer, category) with map-side combining, so
    the join with the profiles moves at most one row per customer and category,
    however many lines a single customer has.
    """
    lines = facts.filter(F.col("customer_id").isNotNull()).select("customer_id", "product_id").join(
        products.select("product_id", "category"), "product_id")
    per_customer = lines.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("_n"))
    prof = latest_profiles(profiles).select("customer_id", "age_group", "location", "customer_segment")
    return per_customer.join(prof, "customer_id").groupBy("age_group", "location", "customer_segment", "category").agg(
        F.sum("_n").cast("long").alias("line_count"))


def category_naive_bayes(cells: DataFrame, weighted: bool = False) -> DataFrame:
    """Multinomial Naive Bayes from demographic codes to category, scored on its training cells.

    Each of the four text fields is coded 0-based by its sorted distinct values.
    With weight ``w`` (``line_count`` when ``weighted``, else 1), class prior
    ``n_c/n`` and feature sums ``S_cj``, a cell scores
    ``log(n_c/n) + sum_j x_j log((S_cj + 1)/(sum_j S_cj + 3))`` per class; the
    highest score wins, ties to the lowest class code.  The class table is one
    row per category, gathered into one broadcast array.  The code tables are
    one row per distinct field value; pass checkpointed ``cells`` when they are
    expensive, as every code table reads them.
    """
    fields = ("age_group", "location", "customer_segment", "category")
    base = cells.dropna(subset=list(fields))
    rows = base
    for f in fields:
        codes = base.select(f).distinct().withColumn(f"{f}_code", F.dense_rank().over(Window.orderBy(f)) - 1)
        rows = rows.join(bounded_broadcast(codes), f)
    w = F.col("line_count").cast("double") if weighted else F.lit(1.0)
    rows = rows.withColumn("_w", w)
    xs = ("age_group_code", "location_code", "customer_segment_code")
    total = rows.agg(F.sum("_w").alias("_n"))
    per_class = rows.groupBy("category", "category_code").agg(
        F.sum("_w").alias("_nc"), *[F.sum(F.col("_w") * F.col(x)).alias(f"_s{i}") for i, x in enumerate(xs)])
    denom = F.col("_s0") + F.col("_s1") + F.col("_s2") + F.lit(3.0)
    params = per_class.crossJoin(F.broadcast(total)).select(F.struct(
        F.col("category").alias("name"), F.col("category_code").alias("code"),
        F.log(F.col("_nc") / F.col("_n")).alias("prior"),
        *[F.log((F.col(f"_s{i}") + 1.0) / denom).alias(f"l{i}") for i in range(3)],
    ).alias("c")).agg(F.collect_list("c").alias("_classes"))
    scored = rows.crossJoin(F.broadcast(params)).withColumn(
        "_best",
        F.array_max(F.transform("_classes", lambda c: F.struct(
            (c["prior"] + F.col(xs[0]) * c["l0"] + F.col(xs[1]) * c["l1"] + F.col(xs[2]) * c["l2"]).alias("score"),
            (-c["code"]).alias("neg_code"), c["name"].alias("name")))),
    ).withColumn("predicted_category", F.col("_best.name"))
    acc = scored.agg((F.sum(F.when(F.col("predicted_category") == F.col("category"), F.col("_w")).otherwise(0.0))
                      / F.sum("_w")).alias("accuracy"))
    return scored.crossJoin(F.broadcast(acc)).select(
        *fields, "predicted_category", (F.col("predicted_category") == F.col("category")).alias("correct"), "accuracy")
