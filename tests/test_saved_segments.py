"""Customers are assigned from a saved model; feed lines are remembered as bits."""

from __future__ import annotations

import math
from cartwise.plans import customers
from cartwise.streaming import feed_stream


def test_saved_model_gives_the_clusters_it_was_fitted_with(spark, small_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    customers.save_segment_model(spark, small_dir, model_dir, release="2100-01-01", k=4, n_init=2)
    got = customers.segment_assignment_run(spark, small_dir, model_dir)
    assert got.dtypes == [("customer_id", "bigint"), ("cluster", "int"), ("segment", "string"), ("distance", "double")]
    sizes = {(r.cluster, r.segment): r["count"] for r in got.groupBy("cluster", "segment").count().collect()}
    want = customers.cluster_profiles(spark, small_dir, k=4, n_init=2).collect()
    assert sizes == {(r.cluster, r.segment): r.size for r in want}


def test_later_facts_move_no_centre(spark, small_dir, tmp_path):
    early, late = str(tmp_path / "early"), str(tmp_path / "late")
    customers.save_segment_model(spark, small_dir, early, release="2024-01-01", k=3, n_init=1)
    customers.save_segment_model(spark, small_dir, late, release="2024-06-01", k=3, n_init=1)
    scales = spark.read.parquet(f"{early}/scales").first()
    clusters = {r.cluster: r for r in spark.read.parquet(f"{early}/clusters").collect()}
    assert scales != spark.read.parquet(f"{late}/scales").first()
    features = {r.customer_id: r for r in customers.customer_features(spark, small_dir).dropna().collect()}
    got = customers.segment_assignment_run(spark, small_dir, early).collect()
    assert {r.customer_id for r in got} == set(features)  # those too who first bought after the release
    for r in got:
        f = features[r.customer_id].asDict()
        z = [(float(f[c]) - scales[f"m_{c}"]) / scales[f"s_{c}"] for c in customers.segments.FEATURES]
        distance = {i: math.dist(z, c.centre) for i, c in clusters.items()}
        assert math.isclose(r.distance, min(distance.values()), rel_tol=1e-9)
        assert math.isclose(distance[r.cluster], r.distance, rel_tol=1e-9) and r.segment == clusters[r.cluster].segment


def test_loaded_lines_are_recognised_by_their_marks(spark):
    loaded = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 5_000_000, 2 ** 40]
    asked = sorted({n + d for n in loaded for d in (-1, 0, 1)} - {-1} | {123_456_789})
    marks = feed_stream._line_marks(spark.createDataFrame([(n,) for n in loaded * 2], "seq long"))
    new = feed_stream._not_loaded(spark.createDataFrame([(n, "x") for n in asked], "seq long, item string"), marks)
    assert new.columns == ["seq", "item"] and sorted(r.seq for r in new.collect()) == [n for n in asked if n not in loaded]
