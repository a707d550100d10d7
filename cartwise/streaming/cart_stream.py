"""Live cart state and recommendations from the add/remove event stream.

Spark keeps each cart's events and current lines in its state store, a few hundred
neighbouring carts in one value, as a call for every single cart takes far longer than
its few events.  A micro-batch reads and changes only the values that its events touch,
and returns only the carts that they change, so its work doesn't grow with the log.  The events stay in the state because a late one counts at its client time,
however late it is, and a copy of an event changes nothing.

The state store and the file source share one checkpoint, so a stopped stream goes on
where it was.  Current lines are read from the state itself.  A batch of
recommendations is written with an overwrite of its own partition, so a batch that
runs again after a restart replaces its output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cartwise import schemas
from cartwise.operators import recommend as rec
from cartwise.sources.sinks import overwrite_partitions, read_if_exists

#: Keeps state on the executors' disks, with only the carts in use in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LINES_SCHEMA = "cart_id long, product_id long, quantity long"
STATE_SCHEMA = "events binary, cart_ids array<long>, product_ids array<long>, quantities array<long>"
#: Carts whose ids differ only in this many last bits share a state value.
SHARED_BITS = 8
EVENT = np.dtype([("cart_id", "i8"), ("product_id", "i8"), ("at", "i8"), ("event_id", "i8"), ("step", "i8")])


def event_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Cart events landing as Parquet files, read in arrival order."""
    return (
        spark.readStream.schema(schemas.CART_EVENTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def line_quantities(events: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cart, product and quantity of each cart line after all events in the order of their times; none falls below 0.

    The quantity is the sum of all steps less the lowest sum on the way, if that is below 0.
    """
    events = events[np.lexsort((events["event_id"], events["at"], events["product_id"], events["cart_id"]))]
    carts, products = events["cart_id"], events["product_id"]
    first = np.flatnonzero(np.append(True, (carts[1:] != carts[:-1]) | (products[1:] != products[:-1])))
    sums = np.cumsum(events["step"])
    before = np.append(0, sums)[first]
    last = np.append(first[1:], len(events)) - 1
    return carts[first], products[first], sums[last] - np.minimum(before, np.minimum.reduceat(sums, first))


def _add_events(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new events to the state of their carts; return all lines of these carts, those with quantity 0 too."""
    parts = []
    for frame in frames:
        new = np.empty(len(frame), EVENT)
        for name in EVENT.names:
            new[name] = frame[name] if name != "cart_id" or key[0] is not None else 0  # events without a cart share a key
        parts.append(new)
    changed = np.unique(np.concatenate([new["cart_id"] for new in parts]))
    events = np.concatenate(([np.frombuffer(state.get[0], EVENT)] if state.exists else []) + parts)
    events = events[np.lexsort((events["event_id"], events["cart_id"]))]
    again = (events["event_id"][1:] == events["event_id"][:-1]) & (events["cart_id"][1:] == events["cart_id"][:-1])
    events = events[np.append(True, ~again)]
    carts, products, quantities = line_quantities(events)
    state.update((events.tobytes(), carts.tolist(), products.tolist(), quantities.tolist()))
    now = np.isin(carts, changed)
    yield pd.DataFrame({"cart_id": carts[now] if key[0] is not None else None, "product_id": products[now], "quantity": quantities[now]})


def changed_carts(events: DataFrame) -> DataFrame:
    """All lines of each cart that a micro-batch of ``events`` touches."""
    action = F.lower(F.trim("action"))
    steps = events.select(
        "cart_id", "product_id", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', ts)").alias("at"), "event_id",
        F.when(action == "add", 1).when(action == "remove", -1).alias("step"), F.shiftright("cart_id", SHARED_BITS).alias("carts"))
    return steps.where("product_id is not null and step is not null").groupBy("carts").applyInPandasWithState(
        _add_events, LINES_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def _run(lines: DataFrame, out_dir: str, write=None) -> None:
    """Process all landed files, going on from the checkpoint in ``out_dir``."""
    writer = lines.writeStream.outputMode("update").option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
    writer = writer.foreachBatch(write) if write else writer.format("noop")
    conf, setting = lines.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(setting)
    conf.set(setting, STATE_STORE)
    try:  # the query keeps the settings that it starts with
        query = writer.trigger(availableNow=True).start()
    finally:
        conf.set(setting, before)
    query.awaitTermination()


def run_cart_state_stream(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Apply every landed event file (resuming from the checkpoint) and return the current cart lines."""
    _run(changed_carts(event_stream(spark, landing_dir, max_files_per_trigger)), out_dir)
    return current_cart_lines(spark, out_dir)


def current_cart_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current lines with a positive quantity, from the state that the last micro-batch left."""
    try:
        carts = spark.read.format("statestore").load(os.path.join(out_dir, "_checkpoint"))
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], LINES_SCHEMA)  # no event has arrived yet
    lines = carts.select("key.carts", F.explode(F.arrays_zip(
        F.col("value.groupState.cart_ids").alias("cart_id"), F.col("value.groupState.product_ids").alias("product_id"), F.col("value.groupState.quantities").alias("quantity"))).alias("line"))
    return lines.select(F.when(F.col("carts").isNotNull(), F.col("line.cart_id")).alias("cart_id"),
                        "line.product_id", "line.quantity").where("quantity > 0")


def _current(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """Each cart's rows of a table from the latest batch that touched it."""
    touched, rows = (read_if_exists(spark, os.path.join(out_dir, n)) for n in ("touched", name))
    if touched is None or rows is None:
        return spark.createDataFrame([], schema)
    last = touched.groupBy("cart_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["cart_id", "batch_id"]).select(*spark.createDataFrame([], schema).columns)


def _write_recommendations(batch: DataFrame, batch_id: int, out_dir: str, products: DataFrame,
                           rules: DataFrame, top_n: int) -> None:
    lines = batch.persist()
    touched = lines.select("cart_id").distinct().withColumn("batch_id", F.lit(batch_id))
    items = lines.where("quantity > 0").join(products.select("product_id", F.col("name").alias("item")), "product_id")
    recs = rec.recommend(items, rules, top_n).select(
        "cart_id", "rank", "item", "reason_item", "confidence_pct", "lift", "strength").withColumn(
        "batch_id", F.lit(batch_id))
    overwrite_partitions(touched, os.path.join(out_dir, "touched"), ["batch_id"])
    overwrite_partitions(recs, os.path.join(out_dir, "recommendations"), ["batch_id"])
    lines.unpersist()


def run_cart_recommendation_stream(spark: SparkSession, landing_dir: str, out_dir: str, products: DataFrame,
                                   rules: DataFrame, top_n: int = 5, max_files_per_trigger: int = 1) -> DataFrame:
    """Keep top recommendations of live carts current; returns the current recommendations.

    Each micro-batch recomputes recommendations only for the carts it changed,
    with the (bounded, broadcast) rules table.
    """
    catalog = products.select("product_id", "name").persist()
    served = rules.persist()
    _run(changed_carts(event_stream(spark, landing_dir, max_files_per_trigger)), out_dir,
         lambda df, bid: _write_recommendations(df, bid, out_dir, catalog, served, top_n))
    catalog.unpersist()
    served.unpersist()
    return current_recommendations(spark, out_dir)


def current_recommendations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each cart's recommendations from the latest batch that touched it."""
    schema = "cart_id long, rank int, item string, reason_item string, confidence_pct double, lift double, strength string"
    return _current(spark, out_dir, "recommendations", schema)
