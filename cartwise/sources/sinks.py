"""Table sinks.  Only jobs write; operators return DataFrames."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later steps start from the written files, so a
    lost executor recomputes from the table, not from the whole upstream plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Re-running a batch rewrites its own partitions instead of appending copies,
    which makes at-least-once writers (``foreachBatch``, retried jobs) idempotent.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolves the files now, so a missing path fails here
        return df
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # the latter: a folder without files
            raise
        return None


def write_tables(tables: dict[str, DataFrame], root: str, parallel: int = 4) -> dict[str, tuple[str, int]]:
    """Write several independent tables below ``root``, up to ``parallel`` jobs at a time.

    Small report tables leave most cores idle when written one after another;
    Spark schedules jobs submitted from several threads side by side.  Returns
    ``{name: (path, rows)}``, the row count read back from each written table.
    """
    import os
    from concurrent.futures import ThreadPoolExecutor

    def write(name: str) -> tuple[str, int]:
        path = os.path.join(root, name)
        df = tables[name]
        df.write.mode("overwrite").parquet(path)
        return path, df.sparkSession.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(write, name) for name in tables}
        return {name: f.result() for name, f in futures.items()}
