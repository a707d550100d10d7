"""Parser of the raw purchase feed into typed purchase rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.dates import parse_day_first
from cartwise.functions.text import normalize_name

NULL_MEMBER, NULL_ITEM, BAD_DATE = "null_member", "null_item", "bad_date"
#: Feed lines that one task compares, on average, to find copies in a large feed.
LINES_PER_TASK = 500_000

# The same typed rows in DuckDB SQL over the raw table, used as a test oracle.
PURCHASES_SQL = r"""
SELECT seq, member_id, purchase_date, item, source_file, received_at,
       CASE WHEN member_id IS NULL THEN 'null_member'
            WHEN item IS NULL THEN 'null_item'
            WHEN purchase_date IS NULL THEN 'bad_date' END AS reject_reason
FROM (
  SELECT seq, member_number AS member_id,
         CASE WHEN regexp_matches(purchase_date, '^(\d{1,2})-(\d{1,2})-(\d{4})$') THEN
           TRY_CAST(regexp_extract(purchase_date, '^(\d{1,2})-(\d{1,2})-(\d{4})$', 3) || '-' ||
                    lpad(regexp_extract(purchase_date, '^(\d{1,2})-(\d{1,2})-(\d{4})$', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(purchase_date, '^(\d{1,2})-(\d{1,2})-(\d{4})$', 1), 2, '0') AS DATE)
         END AS purchase_date,
         lower(nullif(regexp_replace(item_description, '^\s+|\s+$', '', 'g'), '')) AS item,
         source_file, received_at
  FROM (SELECT DISTINCT ON (seq) * FROM purchase_lines ORDER BY seq))
"""


def _dealt_by_seq(feed: DataFrame) -> DataFrame:
    """The lines with all copies of one in the same partition, which holds about ``LINES_PER_TASK`` at most."""
    parts = -(-feed.count() // LINES_PER_TASK)
    if parts <= feed.sparkSession.sparkContext.defaultParallelism:
        return feed.repartition("seq")
    return feed.repartition(parts, "seq")


def parse_purchases(feed: DataFrame) -> DataFrame:
    """Typed purchase rows, one per ``seq``, with a reject reason for invalid lines.

    * exact copies of a delivered line (same ``seq``) collapse to one row;
    * ``item`` is the description trimmed and lower-cased, empty as null;
    * ``purchase_date`` is the day-first date, null when not a real ``d-m-yyyy`` date;
    * ``reject_reason`` is ``null_member``, ``null_item`` or ``bad_date`` (first that
      applies) and null for valid lines.

    Lines delivered twice are exact copies (same ``seq``, same values), so the
    collapse is a whole-row ``distinct``, a hash aggregate that needs no sort of the
    feed.  Lines are dealt out by ``seq`` before it, to more tasks for a larger
    feed, as the aggregate holds all different lines of its task in memory.
    """
    one_per_seq = _dealt_by_seq(feed).distinct()
    typed = one_per_seq.select(
        F.col("seq"),
        F.col("member_number").alias("member_id"),
        parse_day_first("purchase_date").alias("purchase_date"),
        normalize_name("item_description").alias("item"),
        F.col("source_file"),
        F.col("received_at"),
    )
    reason = (
        F.when(F.col("member_id").isNull(), F.lit(NULL_MEMBER))
        .when(F.col("item").isNull(), F.lit(NULL_ITEM))
        .when(F.col("purchase_date").isNull(), F.lit(BAD_DATE))
    )
    return typed.withColumn("reject_reason", reason)


def valid_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase rows without a reject reason."""
    return purchases.filter(F.col("reject_reason").isNull())


def member_item_lines(purchases: DataFrame) -> DataFrame:
    """Rows with a member and an item, whatever their date: the input of customer baskets."""
    return purchases.filter(F.col("member_id").isNotNull() & F.col("item").isNotNull())
