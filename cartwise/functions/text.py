"""Text normalization expressions, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed at both ends of names: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def clean_text(col: Column | str) -> Column:
    """Trim white space at both ends; an empty result becomes null."""
    c = F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))
    return F.when(c == "", F.lit(None)).otherwise(c)


def normalize_name(col: Column | str) -> Column:
    """Item name key: trimmed, lower-cased, empty as null.

    Feed lines, price-list rows and catalog names are all compared on this key,
    so ``" Fresh Milk"`` and ``"fresh milk"`` name the same product.
    """
    return F.lower(clean_text(col))


def title_case(col: Column | str) -> Column:
    """Trimmed title case; only white space separates words: ``" são MIGUEL-sul"`` -> ``"São Miguel-sul"``."""
    return F.initcap(F.lower(clean_text(col)))


def keyword_text(col: Column | str) -> Column:
    """Search keywords of a product name: ``/`` and ``-`` become spaces."""
    return F.translate(F.col(col) if isinstance(col, str) else col, "/-", "  ")
