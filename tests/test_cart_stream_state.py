"""The cart stream gives what the batch job gives, however late an event arrives."""

from __future__ import annotations

import datetime as dt

from cartwise import schemas
from cartwise.operators.carts import cart_state
from cartwise.streaming import cart_stream


def test_very_late_events_and_copies_count_as_in_the_batch_job(spark, tmp_path):
    now = dt.datetime(2024, 6, 1, 12)
    late = now - dt.timedelta(days=30)
    # Made-up clicks; the second delivery brings an event a month late, a copy, and a removal that empties cart 3.
    deliveries = [
        [(1, now, 1, 5, "add"), (2, now, 1, 5, "remove"), (3, now, 2, 7, "add"), (4, now, 3, 9, "add")],
        [(5, late, 1, 5, "add"), (3, now, 2, 7, "add"), (6, now + dt.timedelta(hours=1), 3, 9, "remove")],
        [(7, late, 2, 8, "add")],
    ]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for rows in deliveries:
        events = [dict(zip(("event_id", "ts", "cart_id", "product_id", "action"), r)) for r in rows]
        spark.createDataFrame(events, schemas.CART_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        got = cart_stream.run_cart_state_stream(spark, landing, out)  # goes on from the checkpoint each time
        want = cart_state(spark.read.schema(schemas.CART_EVENTS).parquet(landing))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_no_events_give_no_lines(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    assert cart_stream.run_cart_state_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out")).count() == 0


def test_neighbouring_carts_share_a_state_value_but_only_changed_carts_are_returned(spark, tmp_path):
    landing, out, at = str(tmp_path / "landing"), str(tmp_path / "out"), dt.datetime(2024, 6, 1, 12)
    first = [(i, at, i - 300, i % 7, "add") for i in range(600)]  # made-up clicks, some of carts with negative ids
    returned = []
    for rows in (first, [(600, at, 5, 1, "add"), (601, at, -300, 0, "remove")]):
        events = [dict(zip(("event_id", "ts", "cart_id", "product_id", "action"), r)) for r in rows]
        spark.createDataFrame(events, schemas.CART_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        returned.clear()
        cart_stream._run(cart_stream.changed_carts(cart_stream.event_stream(spark, landing)), out,
                         lambda batch, _: returned.extend(map(tuple, batch.collect())))
    assert sorted(returned) == [(-300, 0, 0), (5, 1, 1), (5, 4, 1)]
    assert spark.read.format("statestore").load(f"{out}/_checkpoint").count() == 4
    want = cart_state(spark.read.schema(schemas.CART_EVENTS).parquet(landing))
    assert sorted(map(tuple, cart_stream.current_cart_lines(spark, out).collect())) == sorted(map(tuple, want.collect()))
