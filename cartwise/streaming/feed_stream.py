"""Load feed files as they arrive, each file once, surviving restarts.

The file source records every micro-batch's file list in its checkpoint before
the batch runs, so a restarted query re-runs an unfinished batch over exactly
the same files.  ``foreachBatch`` is at-least-once; every write of a batch
therefore *overwrites* the partition named after the batch id (facts,
quarantine, per-file counts and the audit row), which makes a re-run replace
rather than duplicate.

A line delivered again in a later file loads once.  The sequence numbers of loaded lines
are kept as bits, in folders of neighbouring numbers, so a batch looks up little more
than its own numbers, however many lines have been loaded.
"""

from __future__ import annotations

import datetime as _dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.operators import etl
from cartwise.sources.sinks import overwrite_partitions, read_if_exists
from cartwise.sources.tables import read_purchase_csv

#: Sequence numbers whose marks lie in one folder; a batch reads only the folders of its own numbers.
FOLDER_LINES = 1 << 22
FILE_COUNTS_SCHEMA = "source_file string, lines long, loaded long, rejected long"


def _line_marks(lines: DataFrame) -> DataFrame:
    """The sequence numbers of ``lines`` as bitmaps, each for 32768 numbers in a row, and the folder that each belongs to."""
    return lines.groupBy(F.bitmap_bucket_number("seq").alias("block"), F.floor(F.col("seq") / FOLDER_LINES).alias("folder")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("marks"))


def _not_loaded(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """The ``lines`` without a mark; bit ``n`` of a bitmap is bit ``n % 8`` of its byte ``n // 8``."""
    folders = [r.folder for r in lines.select(F.floor(F.col("seq") / FOLDER_LINES).alias("folder")).distinct().collect()]
    known = marks.filter(F.col("folder").isin(folders)).groupBy("block").agg(F.bitmap_or_agg("marks").alias("marks"))
    bit = F.bitmap_bit_position("seq")
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, bit % 8), F.lit(0)) == 1
    return lines.withColumn("block", F.bitmap_bucket_number("seq")).join(known, "block", "left").filter(~marked).select(*lines.columns)


def _process_batch(batch: DataFrame, batch_id: int, products: DataFrame, out_dir: str) -> None:
    from concurrent.futures import ThreadPoolExecutor

    started = time.time()
    spark = batch.sparkSession
    lines = batch.distinct()
    earlier = read_if_exists(spark, os.path.join(out_dir, "loaded_lines"))
    if earlier is not None:  # a line delivered again in a later file is the same line
        lines = _not_loaded(lines, earlier.filter(F.col("batch_id") < batch_id))
    checked = etl.validate_batch(lines, products).withColumn("batch_id", F.lit(batch_id)).persist()
    loaded = checked.filter(F.col("reject_reason").isNull()).withColumn("purchase_date", etl.purchase_day())
    facts = etl.fact_rows(loaded, products).withColumn("batch_id", F.lit(batch_id))
    per_file = checked.groupBy("source_file").agg(
        F.countDistinct("seq").alias("lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("loaded"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.max("seq").alias("_last_seq"),
    ).withColumn("batch_id", F.lit(batch_id)).persist()
    outputs = [
        (facts, "fact_transactions"),
        (checked.filter(F.col("reject_reason").isNotNull()), "quarantine"),
        (per_file.drop("_last_seq"), "file_counts"),
    ]
    # The outputs are independent, so they are written by concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        for f in [pool.submit(overwrite_partitions, df, os.path.join(out_dir, name), ["batch_id"]) for df, name in outputs]:
            f.result()
    totals = per_file.agg(F.sum("loaded").alias("l"), F.sum("rejected").alias("r"), F.max("_last_seq").alias("o")).first()
    per_file.unpersist()
    # The marks come last: the lines were compared with the same table, and Spark drops what it keeps of them when that is written.
    overwrite_partitions(_line_marks(checked).withColumn("batch_id", F.lit(batch_id)), os.path.join(out_dir, "loaded_lines"),
                         ["folder", "batch_id"])
    checked.unpersist()
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    audit = spark.createDataFrame(
        [(int(batch_id), now, "fact_transactions", int(totals["l"] or 0), int(totals["r"] or 0), "SUCCESS", None,
          float(time.time() - started), totals["o"])], schemas.LOAD_AUDIT).withColumn("batch_id", F.lit(batch_id))
    overwrite_partitions(audit, os.path.join(out_dir, "load_audit"), ["batch_id"])


def start_feed_stream(spark: SparkSession, landing_dir: str, products: DataFrame, out_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int = 64, file_format: str = "parquet"):
    """Start the loader over feed files landing in ``landing_dir``, Parquet or (``file_format="csv"``) headered CSV.

    Files are taken oldest first, at most ``max_files_per_trigger`` per micro-batch,
    and the query stops once every file present at start is processed
    (``availableNow``).  Returns the ``StreamingQuery``.
    """
    catalog = products.select("product_id", "name", "price", "category")
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("recursiveFileLookup", "true")
    source = read_purchase_csv(reader, landing_dir) if file_format == "csv" else \
        reader.schema(schemas.PURCHASE_LINES).parquet(landing_dir)
    return (
        source.writeStream.foreachBatch(lambda df, bid: _process_batch(df, bid, catalog, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def file_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final per-file counts written by the loader (``source_file, lines, loaded, rejected``)."""
    counts = read_if_exists(spark, os.path.join(out_dir, "file_counts"))
    if counts is None:
        return spark.createDataFrame([], FILE_COUNTS_SCHEMA)
    return counts.groupBy("source_file").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("loaded").cast("long").alias("loaded"),
        F.sum("rejected").cast("long").alias("rejected"))


def loaded_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Facts appended by the loader so far."""
    return spark.read.parquet(os.path.join(out_dir, "fact_transactions")).drop("batch_id")


def run_feed_stream(spark: SparkSession, landing_dir: str, products: DataFrame, out_dir: str,
                    max_files_per_trigger: int = 64, file_format: str = "parquet") -> DataFrame:
    """Process every landed file (resuming from the checkpoint) and return the per-file counts."""
    catalog = products.select("product_id", "name", "price", "category").persist()
    query = start_feed_stream(spark, landing_dir, catalog, out_dir, os.path.join(out_dir, "_checkpoint"),
                              max_files_per_trigger, file_format)
    query.awaitTermination()
    catalog.unpersist()
    return file_counts(spark, out_dir)
