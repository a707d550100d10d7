"""A larger feed is dealt out to more tasks, so that none holds more lines."""

from __future__ import annotations

import datetime

import pytest

from cartwise import schemas
from cartwise.plans import mining, reports, warehouse
from cartwise.sources import feed


@pytest.mark.parametrize("query", [
    mining.baskets_by_customer,
    warehouse.read_purchases,
    reports.monthly_trend,
    reports.top_items,
    reports.weekday_activity,
])
def test_lines_of_a_task_stay_bounded(spark, tmp_path, monkeypatch, query):
    monkeypatch.setattr(feed, "LINES_PER_TASK", 10)
    day = datetime.datetime(2024, 1, 2)
    rows = [(i, i % 7, "01-01-2024", f"item {i % 5}", "a.csv", day) for i in range(2000)]
    spark.createDataFrame(rows + rows[:50], schemas.PURCHASE_LINES).write.parquet(f"{tmp_path}/purchase_lines.parquet")
    plan = query(spark, str(tmp_path))._jdf.queryExecution().toString()
    assert "hashpartitioning(seq" in plan and ", 205), REPARTITION_BY_NUM" in plan
