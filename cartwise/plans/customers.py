"""Customer jobs: features, K-Means segmentation, silhouettes, RFM and the demographic model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import clustering, segments
from cartwise.operators.etl import latest_profiles
from cartwise.plans.common import checkpointed
from cartwise.session import run_dir
from cartwise.sources.sinks import write_table
from cartwise.sources.tables import read_table

ELBOW_K = range(2, 9)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchasing customer: distinct products, mean line price, total spend and line count."""
    return segments.customer_features(read_table(spark, data_dir, "fact_transactions"),
                                      read_table(spark, data_dir, "products"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the four customer features (population deviation)."""
    return segments.standardize(customer_features(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(standardize_features(spark, data_dir))


def fit_sweep(points: DataFrame, ks=ELBOW_K, n_init: int = 10) -> tuple[dict, int]:
    """The best K-Means model of each k, and the k at the elbow of their inertias."""
    n = points.count()
    if n < 3:
        raise ValueError("K-Means needs at least three customers")
    models = clustering.fit_kmeans_many(points, [k for k in ks if k <= n - 1], n_init=n_init)
    return models, clustering.elbow_k(list(models), [m.inertia for m in models.values()])


def elbow_sweep(points: DataFrame, ks=ELBOW_K, n_init: int = 10) -> DataFrame:
    """Inertia and Euclidean silhouette (of a sample, if there are many customers) per k, with the elbow and best-silhouette choices."""
    models, elbow = fit_sweep(points, ks, n_init)
    silhouettes = clustering.sweep_silhouettes(points, models)
    rows = [(k, m.inertia, silhouettes.get(k)) for k, m in models.items()]
    best = max(rows, key=lambda r: (-1e300 if r[2] is None else r[2], -r[0]))[0]
    return points.sparkSession.createDataFrame(
        [(*row, elbow, best) for row in rows],
        "k int, inertia double, silhouette double, elbow_k int, best_silhouette_k int")


def kmeans_elbow(spark: SparkSession, data_dir: str, n_init: int = 10) -> DataFrame:
    """K-Means sweep over k = 2..8 on standardized features: inertia, silhouette and chosen k."""
    return elbow_sweep(_points(spark, data_dir), n_init=n_init)


def _fit_clusters(points: DataFrame, k: int | None, n_init: int):
    """The best model with ``k`` clusters, or as many as the elbow of a sweep suggests."""
    if k is not None:
        return clustering.fit_kmeans(points, k, n_init=n_init), k
    models, k = fit_sweep(points, n_init=n_init)
    return models.get(k) or clustering.fit_kmeans(points, k, n_init=n_init), k


def _segmentation(features: DataFrame, k: int | None, n_init: int):
    points = checkpointed(segments.standardize(features))
    model, k = _fit_clusters(points, k, n_init)
    assigned = clustering.assign(model, points)
    return model, k, assigned, clustering.cluster_profiles(assigned, features, k)


def cluster_profiles(spark: SparkSession, data_dir: str, k: int | None = None, n_init: int = 10) -> DataFrame:
    """Per K-Means cluster: size, mean spend, frequency and unique products, named by spend."""
    return _segmentation(customer_features(spark, data_dir), k, n_init)[3]


def customer_segmentation_run(spark: SparkSession, data_dir: str, k: int | None = None, n_init: int = 10,
                              out_dir: str | None = None) -> DataFrame:
    """Cluster customers (k by the elbow unless given), name segments by spend, write assignments."""
    _, k, assigned, profiles = _segmentation(customer_features(spark, data_dir), k, n_init)
    names = profiles.select("cluster", "segment")
    out = assigned.join(F.broadcast(names), "cluster").select(
        "customer_id", "cluster", "segment", *clustering.Z_COLUMNS).withColumn("k", F.lit(k))
    return write_table(out, os.path.join(out_dir or run_dir(spark, "segments"), "customer_segments"))


def save_segment_model(spark: SparkSession, data_dir: str, model_dir: str, release: str = "2024-07-01",
                       k: int | None = None, n_init: int = 10) -> None:
    """Fit clusters on the facts loaded before the ``release`` date; save their centres and names, and the features' scales."""
    facts = read_table(spark, data_dir, "fact_transactions").filter(F.col("load_date") < F.lit(str(release)).cast("timestamp_ntz"))
    features = checkpointed(segments.customer_features(facts, read_table(spark, data_dir, "products")))
    model, _, _, profiles = _segmentation(features, k, n_init)
    centres = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(model.centres)], "cluster int, centre array<double>")
    write_table(profiles.select("cluster", "segment").join(F.broadcast(centres), "cluster"), os.path.join(model_dir, "clusters"))
    write_table(segments.feature_scales(features), os.path.join(model_dir, "scales"))


def segment_assignment_run(spark: SparkSession, data_dir: str, model_dir: str | None = None, release: str = "2024-07-01",
                           out_dir: str | None = None) -> DataFrame:
    """Assign every customer to the segments of the model saved in ``model_dir``, and write the assignments.

    Nothing is fitted anew, so segments stay comparable between runs.  Without a saved
    model, one is fitted on the facts loaded before ``release`` and saved first.
    """
    if model_dir is None:
        model_dir = run_dir(spark, "segment-model")
        save_segment_model(spark, data_dir, model_dir, release)
    clusters, scales = (spark.read.parquet(os.path.join(model_dir, name)) for name in ("clusters", "scales"))
    points = segments.standardize(customer_features(spark, data_dir), scales=scales)
    return write_table(clustering.nearest_cluster(points, clusters),
                       os.path.join(out_dir or run_dir(spark, "segment-assignments"), "customer_segments"))


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized customers labeled by the segment of their latest profile."""
    prof = latest_profiles(read_table(spark, data_dir, "customer_profiles")).filter(
        F.col("customer_segment").isNotNull()).select("customer_id", F.col("customer_segment").alias("label"))
    return standardize_features(spark, data_dir).join(prof, "customer_id")


def silhouette_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of customers grouped by profile segment, per label and overall."""
    return clustering.silhouette_exact(checkpointed(segment_points(spark, data_dir)))


def silhouette_sampled(spark: SparkSession, data_dir: str, size: int = clustering.SAMPLE_SIZE,
                       seed: int | None = None) -> DataFrame:
    """Sampled mean silhouette of customers grouped by profile segment (a new sample per run unless seeded)."""
    return clustering.silhouette_sampled(checkpointed(segment_points(spark, data_dir)), size, seed)


def rfm_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per purchasing customer: recency in days, fact lines and total spend."""
    return segments.rfm_metrics(read_table(spark, data_dir, "fact_transactions"),
                                read_table(spark, data_dir, "products"), as_of)


def rfm_segments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Quintile scores and named RFM segment of every purchasing customer.

    The metrics feed three distributed ranks (frequency and two quantile sets),
    so they are checkpointed once instead of being re-aggregated from the facts.
    """
    return segments.rfm_segments(checkpointed(rfm_metrics(spark, data_dir, as_of)))


def rfm_segmentation_run(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Score every purchasing customer on R, F and M quintiles and write the segment table."""
    return write_table(rfm_segments(spark, data_dir, as_of),
                       os.path.join(out_dir or run_dir(spark, "rfm"), "rfm_segments"))


def rfm_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customers and share per RFM segment."""
    return segments.rfm_summary(rfm_segments(spark, data_dir, as_of))


def rfm_migration_run(spark: SparkSession, data_dir: str, from_date: str = "2024-06-30",
                      to_date: str = "2024-12-31") -> DataFrame:
    """How customers moved between RFM segments from one date to another; later facts play no part."""
    facts, products = read_table(spark, data_dir, "fact_transactions"), read_table(spark, data_dir, "products")
    scored = []
    for day in (str(from_date), str(to_date)):
        known = facts.filter(F.col("time_id") <= int(day.replace("-", "")))
        scored.append(segments.rfm_segments(checkpointed(segments.rfm_metrics(known, products, day))))
    return segments.rfm_migration(*scored)


def demographic_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines per age group, location, customer segment and category."""
    return segments.demographic_category_counts(read_table(spark, data_dir, "fact_transactions"),
                                                read_table(spark, data_dir, "products"),
                                                read_table(spark, data_dir, "customer_profiles"))


def category_naive_bayes(spark: SparkSession, data_dir: str, weighted: bool = False) -> DataFrame:
    """Naive Bayes from demographics to bought category, with accuracy; each cell counts once unless ``weighted``."""
    return segments.category_naive_bayes(checkpointed(demographic_category_counts(spark, data_dir)), weighted)


def category_naive_bayes_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same classifier, with each cell weighted by its purchase lines."""
    return category_naive_bayes(spark, data_dir, weighted=True)


# DuckDB oracles of the jobs above, over the raw tables.
CUSTOMER_FEATURES_SQL = """
SELECT f.customer_id, count(DISTINCT f.product_id) AS unique_products, avg(f.total_price::DOUBLE) AS avg_transaction,
       sum(f.total_price) AS total_spent, count(*) AS purchase_frequency
FROM fact_transactions f JOIN products p ON f.product_id = p.product_id
WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id
"""

STANDARDIZE_FEATURES_SQL = """
WITH r AS (SELECT customer_id, unique_products::DOUBLE AS x1, avg_transaction::DOUBLE AS x2, total_spent::DOUBLE AS x3,
                  purchase_frequency::DOUBLE AS x4
           FROM ({features}) WHERE avg_transaction IS NOT NULL AND total_spent IS NOT NULL),
s AS (SELECT avg(x1) m1, stddev_pop(x1) s1, min(x1) = max(x1) c1, avg(x2) m2, stddev_pop(x2) s2, min(x2) = max(x2) c2,
             avg(x3) m3, stddev_pop(x3) s3, min(x3) = max(x3) c3, avg(x4) m4, stddev_pop(x4) s4, min(x4) = max(x4) c4
      FROM r)
SELECT customer_id,
       CASE WHEN c1 THEN 0 ELSE (x1 - m1) / s1 END AS z_unique_products,
       CASE WHEN c2 THEN 0 ELSE (x2 - m2) / s2 END AS z_avg_transaction,
       CASE WHEN c3 THEN 0 ELSE (x3 - m3) / s3 END AS z_total_spent,
       CASE WHEN c4 THEN 0 ELSE (x4 - m4) / s4 END AS z_purchase_frequency
FROM r, s
"""

SILHOUETTE_BY_SEGMENT_SQL = """
WITH prof AS ({profiles}),
pts AS (SELECT z.*, p.customer_segment AS label FROM ({standardized}) z
        JOIN prof p ON p.customer_id = z.customer_id WHERE p.customer_segment IS NOT NULL),
per AS (SELECT a.customer_id AS i, a.label AS li, b.label AS lj,
               avg(sqrt((a.z_unique_products - b.z_unique_products) ^ 2 + (a.z_avg_transaction - b.z_avg_transaction) ^ 2
                   + (a.z_total_spent - b.z_total_spent) ^ 2
                   + (a.z_purchase_frequency - b.z_purchase_frequency) ^ 2)) AS md
        FROM pts a JOIN pts b ON a.customer_id <> b.customer_id GROUP BY ALL),
ab AS (SELECT p.customer_id AS i, p.label AS li, max(CASE WHEN lj = li THEN md END) AS a,
              min(CASE WHEN lj <> li THEN md END) AS b
       FROM pts p LEFT JOIN per ON per.i = p.customer_id GROUP BY ALL),
sv AS (SELECT li, CASE WHEN a IS NULL OR b IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS s
       FROM ab)
SELECT li AS label, count(*) AS size, avg(s) AS silhouette FROM sv GROUP BY li
UNION ALL SELECT 'ALL', count(*), avg(s) FROM sv
"""

RFM_METRICS_SQL = """
SELECT f.customer_id, date_diff('day', max(strptime(f.time_id::VARCHAR, '%Y%m%d')::DATE), {as_of}) AS recency_days,
       count(DISTINCT f.transaction_id) AS frequency, coalesce(sum(f.total_price), 0) AS monetary
FROM fact_transactions f JOIN products p ON f.product_id = p.product_id
WHERE f.customer_id IS NOT NULL AND f.time_id <= {last_day} GROUP BY f.customer_id
"""

RFM_MIGRATION_SQL = """
SELECT coalesce(b.segment, 'New') AS from_segment, a.segment AS to_segment, count(*) AS customers,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY coalesce(b.segment, 'New')) AS share_pct,
       sum(a.monetary) AS monetary
FROM ({after}) a LEFT JOIN ({before}) b USING (customer_id) GROUP BY 1, 2
"""

RFM_SEGMENTS_SQL = """
WITH m AS ({metrics}),
e AS (SELECT quantile_cont(recency_days::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM m),
r AS (SELECT m.*, row_number() OVER (ORDER BY frequency, customer_id) AS fr FROM m),
s AS (SELECT r.customer_id, r.recency_days, r.frequency, r.monetary,
             6 - least(5, 1 + len(list_filter(e.re, lambda x: x < r.recency_days::DOUBLE))) AS r_score,
             CASE WHEN e.n <= 1 THEN 1 ELSE greatest(1, ceil(5.0 * (r.fr - 1) / (e.n - 1)))::INTEGER END AS f_score,
             least(5, 1 + len(list_filter(e.me, lambda x: x < r.monetary::DOUBLE))) AS m_score
      FROM r, e)
SELECT *, r_score + f_score + m_score AS rfm_score,
       CASE WHEN r_score + f_score + m_score >= 12 THEN 'Champions'
            WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Customers'
            WHEN r_score + f_score + m_score >= 8 THEN 'Potential Loyalists'
            WHEN r_score + f_score + m_score >= 6 THEN 'At Risk' ELSE 'Needs Attention' END AS segment
FROM s
"""

RFM_SUMMARY_SQL = """
SELECT segment, count(*) AS customers, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM ({segments}) GROUP BY segment
"""

DEMOGRAPHIC_CATEGORY_COUNTS_SQL = """
WITH prof AS ({profiles})
SELECT pr.age_group, pr.location, pr.customer_segment, p.category, count(*) AS line_count
FROM fact_transactions f JOIN products p ON f.product_id = p.product_id JOIN prof pr ON pr.customer_id = f.customer_id
WHERE f.customer_id IS NOT NULL GROUP BY ALL
"""

CATEGORY_NAIVE_BAYES_SQL = """
WITH cells AS (SELECT * FROM ({counts}) WHERE age_group IS NOT NULL AND location IS NOT NULL
               AND customer_segment IS NOT NULL AND category IS NOT NULL),
ca AS (SELECT age_group, dense_rank() OVER (ORDER BY age_group) - 1 AS xa FROM (SELECT DISTINCT age_group FROM cells)),
cl AS (SELECT location, dense_rank() OVER (ORDER BY location) - 1 AS xl FROM (SELECT DISTINCT location FROM cells)),
cs AS (SELECT customer_segment, dense_rank() OVER (ORDER BY customer_segment) - 1 AS xs
       FROM (SELECT DISTINCT customer_segment FROM cells)),
cc AS (SELECT category, dense_rank() OVER (ORDER BY category) - 1 AS y FROM (SELECT DISTINCT category FROM cells)),
coded AS (SELECT c.*, xa, xl, xs, y, {weight}::DOUBLE AS w FROM cells c JOIN ca USING (age_group)
          JOIN cl USING (location) JOIN cs USING (customer_segment) JOIN cc USING (category)),
cls AS (SELECT category AS name, y AS code, sum(w) AS nc, sum(w * xa) AS s0, sum(w * xl) AS s1, sum(w * xs) AS s2
        FROM coded GROUP BY category, y),
par AS (SELECT name, code, ln(nc / (SELECT sum(w) FROM coded)) AS prior,
               ln((s0 + 1.0) / (s0 + s1 + s2 + 3.0)) AS l0, ln((s1 + 1.0) / (s0 + s1 + s2 + 3.0)) AS l1,
               ln((s2 + 1.0) / (s0 + s1 + s2 + 3.0)) AS l2 FROM cls),
best AS (SELECT c.*, p.name AS pred FROM coded c, par p
         QUALIFY row_number() OVER (PARTITION BY c.age_group, c.location, c.customer_segment, c.category
                                    ORDER BY p.prior + c.xa * p.l0 + c.xl * p.l1 + c.xs * p.l2 DESC, p.code) = 1)
SELECT age_group, location, customer_segment, category, pred AS predicted_category, pred = category AS correct,
       sum(CASE WHEN pred = category THEN w ELSE 0 END) OVER () / sum(w) OVER () AS accuracy
FROM best
"""


def oracle(name: str) -> str:
    """The DuckDB oracle of one customer job."""
    from cartwise.plans.warehouse import LATEST_PROFILES_SQL

    standardized = STANDARDIZE_FEATURES_SQL.format(features=CUSTOMER_FEATURES_SQL)
    metrics_sql = RFM_METRICS_SQL.format(as_of="current_date", last_day=99991231)
    segments_sql = RFM_SEGMENTS_SQL.format(metrics=metrics_sql)
    before, after = (
        RFM_SEGMENTS_SQL.format(metrics=RFM_METRICS_SQL.format(as_of=f"DATE '{day}'", last_day=day.replace("-", "")))
        for day in ("2024-06-30", "2024-12-31"))
    counts = DEMOGRAPHIC_CATEGORY_COUNTS_SQL.format(profiles=LATEST_PROFILES_SQL)
    return {
        "customer_features": CUSTOMER_FEATURES_SQL,
        "standardize_features": standardized,
        "silhouette_by_segment": SILHOUETTE_BY_SEGMENT_SQL.format(profiles=LATEST_PROFILES_SQL,
                                                                  standardized=standardized),
        "rfm_metrics": metrics_sql,
        "rfm_migration_run": RFM_MIGRATION_SQL.format(before=before, after=after),
        "rfm_segmentation_run": segments_sql,
        "rfm_summary": RFM_SUMMARY_SQL.format(segments=segments_sql),
        "demographic_category_counts": counts,
        "category_naive_bayes": CATEGORY_NAIVE_BAYES_SQL.format(counts=counts, weight="1"),
        "category_naive_bayes_weighted": CATEGORY_NAIVE_BAYES_SQL.format(counts=counts, weight="line_count"),
    }[name]
