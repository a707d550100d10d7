"""Readers for the warehouse and feed tables, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cartwise import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``<name>.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, columns pruned by Catalyst).

    A feed that was not delivered as Parquet is read from ``purchase_lines.csv`` (a file or a folder).
    """
    try:
        return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    except AnalysisException as err:
        if name != "purchase_lines" or err.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_purchase_csv(spark.read, os.path.join(data_dir, f"{name}.csv"))


#: Quotes inside a quoted text are doubled, so commas, backslashes and line breaks in it are plain text.
CSV_OPTIONS = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def read_purchase_csv(reader: DataFrameReader | DataStreamReader, path: str,
                      schema: StructType = schemas.PURCHASE_CSV) -> DataFrame:
    """Scan headered store CSV files (``seq, member_number, purchase_date, item_description``).

    The schema is declared, and dates stay text for the day-first parser.  Unless the
    files carry ``source_file`` and ``received_at`` themselves (see ``schema``), each row
    records the file it came from, so the result has the feed table's layout.  An item
    may hold line breaks, so one task reads one file: deliver large feeds in many files.
    """
    lines = reader.schema(schema).options(**CSV_OPTIONS).csv(path)
    if "source_file" in schema.names:
        return lines
    return lines.withColumn("source_file", F.col("_metadata.file_path")).withColumn(
        "received_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
