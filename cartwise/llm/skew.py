"""Joins that leave large rows where they are, and joins on keys that a large share of all rows may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

#: Ids that are sent to every task, at most, to pick rows without a shuffle.
FEW_IDS = 2_000_000
#: Keys that are sent to every task, at most; all others are held by few rows each.
COMMON_KEYS = 10_000


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], count: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` (``inner`` or ``left``) with ``table``, in which each key is unique and ``count`` tells how many rows hold it.

    At most ``COMMON_KEYS`` of the keys can be held by more than their share of the
    ``total`` rows.  These reach the rows where they are, so that no task
    gathers the rows of one key; the other rows are shuffled.  Null keys join nothing.
    Of the keys that ``table`` lacks, none may be common.
    """
    least = max(1_000, total // COMMON_KEYS + 1)
    common = F.broadcast(table.where(F.col(count) >= least))
    others = rows.join(common.select(*keys), keys, "left_anti").join(table.where(F.col(count) < least), keys, how)
    return rows.join(common, keys).unionByName(others)


def sent_if_few(ids: DataFrame, name: str) -> DataFrame:
    """A written table of numbers, marked to be sent to every task if it is small enough; else rows are shuffled to it."""
    ids = write_table(ids, run_dir(ids.sparkSession, name))
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids
